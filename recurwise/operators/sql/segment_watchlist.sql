-- needs: invoice_monthly health_exact region_scorecard segment_performance
SELECT * FROM segment_performance WHERE metric_month = (SELECT max(metric_month) FROM region_scorecard)
ORDER BY renewal_exposure_usd DESC NULLS LAST, avg_utilization_pct ASC NULLS LAST, segment ASC NULLS LAST
LIMIT 6
