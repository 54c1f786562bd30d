-- needs: invoice_monthly health_exact region_scorecard
SELECT metric_month, region, arr_usd, avg_utilization_pct, renewal_exposure_usd FROM region_scorecard
WHERE metric_month = (SELECT max(metric_month) FROM region_scorecard)
ORDER BY renewal_exposure_usd DESC NULLS LAST, avg_utilization_pct ASC NULLS FIRST, region ASC NULLS FIRST
