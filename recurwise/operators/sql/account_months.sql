-- Each account-month once: distinct panel rows of known accounts with previous-row values and calendar offsets.
SELECT m.*, a.region, a.segment, a.acquisition_channel, a.signup_date,
       CASE WHEN m.seats_purchased <> 0 THEN
            sign(m.active_seats) * sign(m.seats_purchased)
            * ((2 * abs(CAST(m.active_seats AS HUGEINT)) * 10000 + abs(m.seats_purchased)) // (2 * abs(m.seats_purchased)))
       END AS util_bp,
       coalesce(lag(m.arr_usd) OVER w, 0) AS prior_arr, coalesce(lag(m.active_seats) OVER w, 0) AS prior_seats,
       CAST(left(m.metric_month, 4) AS INT) * 12 + CAST(right(m.metric_month, 2) AS INT) AS i,
       year(a.signup_date) * 12 + month(a.signup_date) AS signup_i
FROM (SELECT DISTINCT * FROM raw_monthly_lifecycle_metrics) m JOIN raw_accounts a USING (account_id)
WHERE regexp_full_match(m.metric_month, '[0-9]{4}-(0[1-9]|1[0-2])')
WINDOW w AS (PARTITION BY m.account_id ORDER BY m.metric_month)
