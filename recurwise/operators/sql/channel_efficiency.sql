-- needs: invoice_monthly health_exact channel_acquisition channel_activation
WITH roll AS (
    SELECT spend_month AS cohort_month, region, channel AS acquisition_channel,
           sum(spend_usd) AS spend, sum(leads_generated) AS leads, sum(sql_generated) AS sqls
    FROM raw_marketing_spend
    WHERE regexp_full_match(spend_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY 1, 2, 3
), j AS (
    SELECT r.*, coalesce(q.new_accounts, 0) AS new_accounts, coalesce(v.activated_accounts, 0) AS activated_accounts,
           coalesce(q.avg_first_year_arr_usd, 0) AS avg_first_year_arr_usd
    FROM roll r
    LEFT JOIN channel_acquisition q USING (cohort_month, region, acquisition_channel)
    LEFT JOIN channel_activation v USING (cohort_month, region, acquisition_channel)
)
SELECT cohort_month, region, acquisition_channel, CAST(spend AS DOUBLE) AS spend_usd,
       CAST(leads AS BIGINT) AS leads_generated, CAST(sqls AS BIGINT) AS sql_generated,
       CAST(new_accounts AS BIGINT) AS new_accounts, CAST(activated_accounts AS BIGINT) AS activated_accounts,
       avg_first_year_arr_usd,
       CASE WHEN new_accounts > 0 AND spend IS NOT NULL THEN
           CAST(sign(spend) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) + new_accounts) // (2 * new_accounts)) AS DOUBLE) / 100
       END AS cac_proxy_usd,
       CASE WHEN new_accounts > 0 THEN
           CAST((2 * CAST(activated_accounts AS HUGEINT) * 10000 + new_accounts) // (2 * new_accounts) AS DOUBLE) / 10000
       END AS ninety_day_activation_pct
FROM j ORDER BY 1, 2, 3
