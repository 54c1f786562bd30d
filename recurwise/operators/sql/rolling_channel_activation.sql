-- needs: account_months
WITH s AS (
    SELECT a.account_id, a.acquisition_channel AS ch, strftime(a.signup_date, '%Y-%m') AS cohort, year(a.signup_date) * 12 + month(a.signup_date) AS i,
           EXISTS (SELECT 1 FROM account_months m WHERE m.account_id = a.account_id AND m.i - m.signup_i <= 2 AND m.active_flag = 1 AND m.util_bp >= 5500) AS ok
    FROM raw_accounts a WHERE a.signup_date IS NOT NULL
), n AS (
    SELECT c.cohort, c.ch, count(*) AS new, count(*) FILTER (s.ok) AS act
    FROM (SELECT DISTINCT cohort, ch, i FROM s) c JOIN s ON s.ch IS NOT DISTINCT FROM c.ch AND c.i - s.i BETWEEN 0 AND 2 GROUP BY ALL
)
SELECT cohort AS cohort_month, ch AS acquisition_channel, new AS new_accounts, act AS activated_accounts,
       ((2 * act * 10000 + new) // (2 * new)) / 10000 AS ninety_day_activation_pct
FROM n ORDER BY cohort_month, acquisition_channel NULLS FIRST
