-- needs: invoice_monthly health_exact
WITH x AS (SELECT metric_month, account_id, coalesce(prior_arr_usd, 0) AS p, arr_usd AS a FROM health_exact)
SELECT metric_month, account_id,
       CAST(CASE WHEN p = 0 AND a > 0 THEN a ELSE 0 END AS DOUBLE) AS new_arr_usd,
       CAST(CASE WHEN a > p AND p > 0 THEN a - p ELSE 0 END AS DOUBLE) AS expansion_arr_usd,
       CAST(CASE WHEN p > a AND a > 0 THEN p - a ELSE 0 END AS DOUBLE) AS contraction_arr_usd,
       CAST(CASE WHEN p > 0 AND a = 0 THEN p ELSE 0 END AS DOUBLE) AS churn_arr_usd,
       CAST(a AS DOUBLE) AS arr_usd
FROM x
