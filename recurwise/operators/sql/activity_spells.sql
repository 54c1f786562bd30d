-- needs: account_months
WITH r AS (
    SELECT *, sum(CASE WHEN active_flag = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY i) AS run,
           max(i) OVER (PARTITION BY account_id) AS last_i
    FROM account_months
), s AS (
    SELECT account_id, min(metric_month) AS first_month, max(metric_month) AS last_month, count(*) AS active_months,
           min(i) AS a, max(i) AS b, any_value(last_i) AS last_i
    FROM r WHERE active_flag = 1 GROUP BY account_id, run
)
SELECT account_id, CAST(row_number() OVER w AS INT) AS spell_number, first_month, last_month, active_months,
       b - a + 1 - active_months AS missing_months,
       CASE WHEN last_i > b THEN 'stopped' WHEN b = (SELECT max(i) FROM account_months) THEN 'open' ELSE 'silent' END AS ended,
       CAST(lead(a) OVER w - b - 1 AS BIGINT) AS pause_months
FROM s WINDOW w AS (PARTITION BY account_id ORDER BY a)
