-- The account-month fact over inputs reduced to one row per panel key and per invoice id.
WITH panel AS (
    SELECT DISTINCT ON (metric_month, account_id) * FROM raw_monthly_lifecycle_metrics
    WHERE account_id IS NOT NULL AND regexp_full_match(metric_month, '[0-9]{4}-(0[1-9]|1[0-2])')
), inv AS (
    SELECT DISTINCT ON (invoice_id) * FROM raw_invoices
), im AS (
    SELECT account_id, strftime(invoice_date, '%Y-%m') AS invoice_month, sum(amount_usd) AS amt,
           CAST(sum(discount_pct) AS DOUBLE) / count(discount_pct) AS disc,
           CAST(sum(days_to_pay) AS DOUBLE) / count(days_to_pay) AS days
    FROM inv WHERE account_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.metric_month, m.account_id, a.account_name, a.region, a.segment, a.acquisition_channel, a.signup_date,
       CAST(a.initial_arr_usd AS DOUBLE) AS initial_arr_usd, CAST(m.arr_usd AS DOUBLE) AS arr_usd,
       CAST(m.active_flag AS INTEGER) AS active_flag, m.seats_purchased, m.active_seats,
       CASE WHEN m.seats_purchased <> 0 THEN CAST(sign(m.active_seats) * sign(m.seats_purchased)
            * ((2 * abs(CAST(m.active_seats AS HUGEINT)) * 10000 + abs(m.seats_purchased)) // (2 * abs(m.seats_purchased)))
            AS DOUBLE) / 10000 END AS utilization_pct,
       CAST(m.feature_adoption_pct AS DOUBLE) AS feature_adoption_pct, m.support_tickets,
       CAST(m.csat_score AS DOUBLE) AS csat_score, m.renewal_due_in_days,
       CAST(coalesce(i.amt, 0) AS DOUBLE) AS invoiced_amount_usd, coalesce(i.disc, 0) AS avg_discount_pct,
       coalesce(i.days, 0) AS avg_days_to_pay,
       CAST(lag(m.arr_usd) OVER (PARTITION BY m.account_id ORDER BY m.metric_month) AS DOUBLE) AS prior_arr_usd,
       lag(m.active_seats) OVER (PARTITION BY m.account_id ORDER BY m.metric_month) AS prior_active_seats
FROM panel m JOIN raw_accounts a ON a.account_id = m.account_id
LEFT JOIN im i ON i.account_id = m.account_id AND i.invoice_month = m.metric_month
