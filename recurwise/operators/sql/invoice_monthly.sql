-- Monthly invoice measures per account; rows without account or date are left out.
SELECT account_id,
       strftime(invoice_date, '%Y-%m') AS invoice_month,
       CAST(sum(amount_usd) AS DOUBLE) AS invoiced_amount_usd,
       CAST(sum(discount_pct) AS DOUBLE) / count(discount_pct) AS avg_discount_pct,
       CAST(sum(days_to_pay) AS DOUBLE) / count(days_to_pay) AS avg_days_to_pay
FROM raw_invoices
WHERE account_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1, 2
