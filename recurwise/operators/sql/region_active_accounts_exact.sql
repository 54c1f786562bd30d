-- needs: invoice_monthly health_exact region_scorecard
-- Exact counts; the estimates must lie within 5% of these.
SELECT metric_month, region, CAST(active_accounts AS DOUBLE) AS active_accounts_estimate FROM region_scorecard
