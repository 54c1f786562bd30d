SELECT strftime(signup_date, '%Y-%m') AS cohort_month, region, acquisition_channel,
       CAST(count(*) AS BIGINT) AS new_accounts,
       CASE WHEN count(initial_arr_usd) > 0 THEN
           CAST(sign(sum(initial_arr_usd)) * ((2 * abs(CAST(sum(initial_arr_usd) * 100 AS HUGEINT)) + count(initial_arr_usd))
                // (2 * count(initial_arr_usd))) AS DOUBLE) / 100
       END AS avg_first_year_arr_usd
FROM raw_accounts GROUP BY 1, 2, 3
