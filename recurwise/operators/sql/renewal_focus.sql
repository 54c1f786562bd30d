-- needs: invoice_monthly health_exact renewal_signals_exact renewal_buckets region_scorecard
SELECT * FROM renewal_buckets WHERE metric_month = (SELECT max(metric_month) FROM region_scorecard)
ORDER BY arr_due_usd DESC NULLS LAST, intervention_accounts DESC NULLS LAST, region ASC NULLS LAST,
         segment ASC NULLS LAST, renewal_window ASC NULLS LAST
LIMIT 10
