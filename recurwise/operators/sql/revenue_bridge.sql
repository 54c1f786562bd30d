-- needs: invoice_monthly health_exact
WITH x AS (SELECT metric_month, coalesce(prior_arr_usd, 0) AS p, arr_usd AS a FROM health_exact)
SELECT metric_month,
       CAST(sum(CASE WHEN p = 0 AND a > 0 THEN a ELSE 0 END) AS DOUBLE) AS new_arr_usd,
       CAST(sum(CASE WHEN a > p AND p > 0 THEN a - p ELSE 0 END) AS DOUBLE) AS expansion_arr_usd,
       CAST(sum(CASE WHEN p > a AND a > 0 THEN p - a ELSE 0 END) AS DOUBLE) AS contraction_arr_usd,
       CAST(sum(CASE WHEN p > 0 AND a = 0 THEN p ELSE 0 END) AS DOUBLE) AS churn_arr_usd,
       CAST(sum(a) AS DOUBLE) AS ending_arr_usd
FROM x GROUP BY 1 ORDER BY 1
