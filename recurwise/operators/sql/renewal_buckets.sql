-- needs: invoice_monthly health_exact renewal_signals_exact
WITH g AS (
    SELECT metric_month, region, segment, renewal_window,
           count(DISTINCT account_id) AS accounts_due,
           CAST(sum(arr_usd) AS DOUBLE) AS arr_due_usd,
           sum(util_bp) AS util_s, count(util_bp) AS util_n,
           CAST(sum(feature_adoption_pct) * 10000 AS HUGEINT) AS adopt_s, count(feature_adoption_pct) AS adopt_n,
           CAST(sum(csat_score) * 100 AS HUGEINT) AS csat_s, count(csat_score) AS csat_n,
           CAST(sum(support_tickets) AS HUGEINT) AS tick_s, count(support_tickets) AS tick_n,
           sum(intervention_flag) AS intervention_accounts
    FROM renewal_signals_exact GROUP BY 1, 2, 3, 4
)
SELECT metric_month, region, segment, renewal_window, CAST(accounts_due AS BIGINT) AS accounts_due, arr_due_usd,
       CASE WHEN util_n > 0 THEN CAST(sign(util_s) * ((2 * abs(util_s) + util_n) // (2 * util_n)) AS DOUBLE) / 10000 END
           AS avg_utilization_pct,
       CASE WHEN adopt_n > 0 THEN CAST(sign(adopt_s) * ((2 * abs(adopt_s) + adopt_n) // (2 * adopt_n)) AS DOUBLE) / 10000 END
           AS avg_feature_adoption_pct,
       CASE WHEN csat_n > 0 THEN CAST(sign(csat_s) * ((2 * abs(csat_s) + csat_n) // (2 * csat_n)) AS DOUBLE) / 100 END
           AS avg_csat_score,
       CASE WHEN tick_n > 0 THEN CAST(sign(tick_s) * ((2 * abs(tick_s) * 100 + tick_n) // (2 * tick_n)) AS DOUBLE) / 100 END
           AS avg_support_tickets,
       CAST(intervention_accounts AS BIGINT) AS intervention_accounts
FROM g ORDER BY 1, 2, 3, 4
