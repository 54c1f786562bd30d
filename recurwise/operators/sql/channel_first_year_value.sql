-- needs: account_months
WITH t AS (SELECT max(i) - 12 AS i FROM account_months),
a AS (
    SELECT acquisition_channel AS ch, count(*) AS new FROM raw_accounts
    WHERE year(signup_date) * 12 + month(signup_date) <= (SELECT i FROM t) GROUP BY 1
), m AS (
    SELECT acquisition_channel AS ch, count(*) FILTER (i - signup_i = 12 AND active_flag = 1) AS kept,
           coalesce(sum(arr_usd) FILTER (i - signup_i < 12), 0) * 100 AS arr
    FROM account_months WHERE signup_i <= (SELECT i FROM t) AND i - signup_i BETWEEN 0 AND 12 GROUP BY 1
), s AS (
    SELECT channel AS ch, coalesce(sum(spend_usd), 0) AS spend FROM raw_marketing_spend
    WHERE regexp_full_match(spend_month, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND CAST(left(spend_month, 4) AS INT) * 12 + CAST(right(spend_month, 2) AS INT) <= (SELECT i FROM t) GROUP BY 1
), u AS (
    SELECT k.ch, coalesce(new, 0) AS new, coalesce(kept, 0) AS kept, CAST((CAST(coalesce(arr, 0) AS HUGEINT) + 6) // 12 AS HUGEINT) AS rev,
           CAST(coalesce(spend, 0) * 100 AS HUGEINT) AS spend
    FROM (SELECT ch FROM a UNION SELECT ch FROM s) k LEFT JOIN a ON a.ch IS NOT DISTINCT FROM k.ch
    LEFT JOIN m ON m.ch IS NOT DISTINCT FROM k.ch LEFT JOIN s ON s.ch IS NOT DISTINCT FROM k.ch
)
SELECT ch AS acquisition_channel, new AS new_accounts, kept AS retained_accounts,
       CASE WHEN new > 0 THEN ((2 * kept * 10000 + new) // (2 * new)) / 10000 END AS retention_pct,
       CAST(rev AS DOUBLE) / 100 AS first_year_revenue_usd, CAST(spend AS DOUBLE) / 100 AS spend_usd,
       CASE WHEN spend > 0 THEN CAST((2 * rev * 10000 + spend) // (2 * spend) AS DOUBLE) / 10000 END AS revenue_per_spend
FROM u ORDER BY acquisition_channel NULLS FIRST
