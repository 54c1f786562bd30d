-- needs: invoice_monthly health_exact cohort_retention channel_activation account_months
WITH e AS (
    SELECT strftime(m.signup_date, '%Y-%m') AS cohort_month, sum(util_bp) AS u, count(util_bp) AS un,
           CAST(sum(feature_adoption_pct) * 10000 AS HUGEINT) AS f, count(feature_adoption_pct) AS fn, avg(v.avg_discount_pct) AS disc
    FROM account_months m LEFT JOIN invoice_monthly v ON v.account_id = m.account_id AND v.invoice_month = m.metric_month
    WHERE i - signup_i BETWEEN 0 AND 2 AND active_flag = 1 GROUP BY 1
), a AS (SELECT cohort_month, sum(activated_accounts) AS n FROM channel_activation GROUP BY 1)
SELECT c.cohort_month, cohort_size, retention_pct,
       CAST((2 * coalesce(n, 0) * 10000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10000 AS ninety_day_activation_pct,
       CAST((2 * u + un) // (2 * un) AS DOUBLE) / 10000 AS avg_utilization_pct,
       CAST((2 * f + fn) // (2 * fn) AS DOUBLE) / 10000 AS avg_feature_adoption_pct, disc AS avg_discount_pct
FROM cohort_retention c LEFT JOIN e USING (cohort_month) LEFT JOIN a USING (cohort_month)
WHERE months_since_signup = 12 ORDER BY retention_pct, cohort_month
