-- needs: invoice_monthly health_exact segment_performance
SELECT metric_month, segment, arr_usd, renewal_exposure_usd, avg_utilization_pct, net_revenue_retention_proxy
FROM segment_performance
WHERE metric_month = (SELECT max(metric_month) FROM segment_performance)
ORDER BY renewal_exposure_usd DESC NULLS LAST, avg_utilization_pct ASC NULLS FIRST, segment ASC NULLS FIRST
