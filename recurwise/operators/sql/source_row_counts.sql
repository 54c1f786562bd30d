SELECT 'raw_accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_accounts
UNION ALL SELECT 'raw_monthly_lifecycle_metrics', count(*) FROM raw_monthly_lifecycle_metrics
UNION ALL SELECT 'raw_invoices', count(*) FROM raw_invoices
UNION ALL SELECT 'raw_marketing_spend', count(*) FROM raw_marketing_spend
