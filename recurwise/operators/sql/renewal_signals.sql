-- needs: invoice_monthly health_exact renewal_signals_exact
SELECT metric_month, account_id, account_name, region, segment, CAST(arr_usd AS DOUBLE) AS arr_usd,
       CAST(util_bp AS DOUBLE) / 10000 AS utilization_pct, CAST(feature_adoption_pct AS DOUBLE) AS feature_adoption_pct,
       CAST(csat_score AS DOUBLE) AS csat_score, support_tickets, renewal_due_in_days, renewal_window,
       CAST(intervention_flag AS INTEGER) AS intervention_flag
FROM renewal_signals_exact
