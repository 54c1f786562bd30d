-- needs: invoice_monthly health_exact segment_performance
SELECT * FROM segment_performance
WHERE metric_month = (SELECT max(metric_month) FROM segment_performance) AND active_accounts = 0
