SELECT metric_month, account_id, CAST(count(*) AS BIGINT) AS row_count
FROM raw_monthly_lifecycle_metrics GROUP BY 1, 2 HAVING count(*) > 1
