-- needs: invoice_monthly health_exact
WITH base AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month, metric_month, account_id, active_flag, signup_idx, month_idx
    FROM health_exact WHERE signup_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_size FROM base GROUP BY 1
), kept AS (
    SELECT cohort_month, metric_month, min(month_idx - signup_idx) AS months_since_signup,
           count(DISTINCT CASE WHEN active_flag = 1 THEN account_id END) AS retained_accounts
    FROM base GROUP BY 1, 2
)
SELECT k.cohort_month, k.metric_month, CAST(k.months_since_signup AS BIGINT) AS months_since_signup,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(k.retained_accounts AS BIGINT) AS retained_accounts,
       CAST((2 * CAST(k.retained_accounts AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10000
           AS retention_pct
FROM kept k JOIN sizes s USING (cohort_month)
ORDER BY 1, 3
