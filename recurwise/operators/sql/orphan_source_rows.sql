WITH known AS (SELECT DISTINCT account_id FROM raw_accounts WHERE account_id IS NOT NULL)
SELECT 'raw_monthly_lifecycle_metrics' AS source_table, 'unknown_account' AS issue, account_id,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw_monthly_lifecycle_metrics
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM known)
GROUP BY 3
UNION ALL
SELECT 'raw_invoices', 'unknown_account', account_id, CAST(count(*) AS BIGINT)
FROM raw_invoices
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM known)
GROUP BY 3
UNION ALL
SELECT 'raw_invoices', 'no_panel_month', i.account_id, CAST(count(*) AS BIGINT)
FROM raw_invoices i
WHERE i.account_id IN (SELECT account_id FROM known) AND i.invoice_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_monthly_lifecycle_metrics m
                  WHERE m.account_id = i.account_id AND m.metric_month = strftime(i.invoice_date, '%Y-%m'))
GROUP BY 3
