-- needs: invoice_monthly health_exact region_scorecard
SELECT * FROM region_scorecard WHERE metric_month = (SELECT max(metric_month) FROM region_scorecard)
ORDER BY renewal_exposure_usd DESC NULLS LAST, avg_utilization_pct ASC NULLS LAST, region ASC NULLS LAST
LIMIT 6
