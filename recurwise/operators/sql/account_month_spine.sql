-- Calendar spine from each signup month through 2025-12.
SELECT account_id,
       strftime(date_trunc('month', signup_date) + to_months(CAST(o AS INTEGER)), '%Y-%m') AS metric_month,
       CAST(o AS BIGINT) AS months_since_signup,
       CAST(365 - 30 * (o % 12) AS BIGINT) AS renewal_due_in_days
FROM raw_accounts,
     range(0, 2025 * 12 + 12 - (year(signup_date) * 12 + month(signup_date)) + 1) AS t(o)
WHERE signup_date IS NOT NULL
