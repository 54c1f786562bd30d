-- needs: invoice_monthly
-- Exact account-month fact: valid months, known accounts, utilization in basis points, previous-row values.
SELECT m.metric_month, m.account_id, a.account_name, a.region, a.segment, a.acquisition_channel,
       a.signup_date, a.initial_arr_usd, m.arr_usd, m.active_flag, m.seats_purchased, m.active_seats,
       CASE WHEN m.seats_purchased <> 0 THEN
            sign(m.active_seats) * sign(m.seats_purchased)
            * ((2 * abs(CAST(m.active_seats AS HUGEINT)) * 10000 + abs(m.seats_purchased)) // (2 * abs(m.seats_purchased)))
       END AS util_bp,
       m.feature_adoption_pct, m.support_tickets, m.csat_score, m.renewal_due_in_days,
       coalesce(i.invoiced_amount_usd, 0) AS invoiced_amount_usd,
       coalesce(i.avg_discount_pct, 0) AS avg_discount_pct,
       coalesce(i.avg_days_to_pay, 0) AS avg_days_to_pay,
       lag(m.arr_usd) OVER (PARTITION BY m.account_id ORDER BY m.metric_month) AS prior_arr_usd,
       lag(m.active_seats) OVER (PARTITION BY m.account_id ORDER BY m.metric_month) AS prior_active_seats,
       year(a.signup_date) * 12 + month(a.signup_date) AS signup_idx,
       CAST(substr(m.metric_month, 1, 4) AS BIGINT) * 12 + CAST(substr(m.metric_month, 6, 2) AS BIGINT) AS month_idx
FROM raw_monthly_lifecycle_metrics m
JOIN raw_accounts a ON a.account_id = m.account_id
LEFT JOIN invoice_monthly i ON i.account_id = m.account_id AND i.invoice_month = m.metric_month
WHERE regexp_full_match(m.metric_month, '[0-9]{4}-(0[1-9]|1[0-2])')
