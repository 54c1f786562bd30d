-- needs: invoice_monthly health_exact
SELECT metric_month, account_id, account_name, region, segment, acquisition_channel, signup_date,
       CAST(initial_arr_usd AS DOUBLE) AS initial_arr_usd, CAST(arr_usd AS DOUBLE) AS arr_usd,
       CAST(active_flag AS INTEGER) AS active_flag, seats_purchased, active_seats,
       CAST(util_bp AS DOUBLE) / 10000 AS utilization_pct,
       CAST(feature_adoption_pct AS DOUBLE) AS feature_adoption_pct, support_tickets,
       CAST(csat_score AS DOUBLE) AS csat_score, renewal_due_in_days,
       CAST(invoiced_amount_usd AS DOUBLE) AS invoiced_amount_usd, avg_discount_pct, avg_days_to_pay,
       CAST(prior_arr_usd AS DOUBLE) AS prior_arr_usd, prior_active_seats
FROM health_exact
