-- needs: invoice_monthly health_exact
WITH g AS (
    SELECT metric_month, region,
           count(DISTINCT CASE WHEN active_flag = 1 THEN account_id END) AS active_accounts,
           CAST(sum(arr_usd) * 100 AS HUGEINT) AS arr_c,
           sum(util_bp) AS util_s, count(util_bp) AS util_n,
           CAST(sum(feature_adoption_pct) * 10000 AS HUGEINT) AS adopt_s, count(feature_adoption_pct) AS adopt_n,
           CAST(sum(csat_score) * 100 AS HUGEINT) AS csat_s, count(csat_score) AS csat_n,
           CAST(sum(support_tickets) AS HUGEINT) AS tick_s, count(support_tickets) AS tick_n,
           CAST(sum(CASE WHEN renewal_due_in_days <= 90 THEN arr_usd ELSE 0 END) AS DOUBLE) AS renewal_exposure_usd
    FROM health_exact GROUP BY 1, 2
), l AS (
    SELECT *, lag(arr_c) OVER (PARTITION BY region ORDER BY metric_month) AS prev_c FROM g
)
SELECT metric_month, region, CAST(active_accounts AS BIGINT) AS active_accounts,
       CAST(arr_c AS DOUBLE) / 100 AS arr_usd,
       CASE WHEN util_n > 0 THEN CAST(sign(util_s) * ((2 * abs(util_s) + util_n) // (2 * util_n)) AS DOUBLE) / 10000 END
           AS avg_utilization_pct,
       CASE WHEN adopt_n > 0 THEN CAST(sign(adopt_s) * ((2 * abs(adopt_s) + adopt_n) // (2 * adopt_n)) AS DOUBLE) / 10000 END
           AS avg_feature_adoption_pct,
       CASE WHEN csat_n > 0 THEN CAST(sign(csat_s) * ((2 * abs(csat_s) + csat_n) // (2 * csat_n)) AS DOUBLE) / 100 END
           AS avg_csat_score,
       CASE WHEN tick_n > 0 THEN CAST(sign(tick_s) * ((2 * abs(tick_s) * 100 + tick_n) // (2 * tick_n)) AS DOUBLE) / 100 END
           AS avg_support_tickets,
       renewal_exposure_usd,
       CASE WHEN prev_c IS NOT NULL AND prev_c <> 0 THEN
           CAST(sign(arr_c) * sign(prev_c) * ((2 * abs(arr_c) * 10000 + abs(prev_c)) // (2 * abs(prev_c))) AS DOUBLE) / 10000
       END AS arr_retention_ratio
FROM l ORDER BY 1, 2
