-- needs: account_months
WITH l AS (
    SELECT account_id, any_value(segment) AS segment, min(i) AS a, max(i) AS b,
           min(i) FILTER (prior_arr > 0 AND arr_usd = 0) AS c
    FROM account_months GROUP BY account_id
), d AS (SELECT segment, coalesce(c, b) - a AS tenure, c IS NOT NULL AS churned FROM l),
g AS (SELECT segment, unnest(range(1, max(tenure) + 1)) AS t FROM d GROUP BY segment),
n AS (
    SELECT g.segment, t, count(*) AS at_risk, count(*) FILTER (churned AND tenure = t) AS lost
    FROM g JOIN d ON d.segment IS NOT DISTINCT FROM g.segment AND tenure >= t GROUP BY ALL
)
SELECT segment, CAST(t AS INT) AS tenure_month, at_risk AS at_risk_accounts, lost AS churned_accounts,
       product(1 - lost / at_risk) OVER (PARTITION BY segment ORDER BY t) AS survival_pct
FROM n ORDER BY segment NULLS FIRST, tenure_month
