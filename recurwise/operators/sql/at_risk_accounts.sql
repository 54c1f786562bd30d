-- needs: invoice_monthly health_exact risk_exact
SELECT metric_month, account_id, account_name, region, segment, acquisition_channel, CAST(arr_usd AS DOUBLE) AS arr_usd,
       CAST(util_bp AS DOUBLE) / 10000 AS utilization_pct, CAST(feature_adoption_pct AS DOUBLE) AS feature_adoption_pct,
       support_tickets, CAST(csat_score AS DOUBLE) AS csat_score, renewal_due_in_days, CAST(risk_dec AS DOUBLE) AS risk_score
FROM risk_exact
WHERE active_flag = 1 AND metric_month = (SELECT max(metric_month) FROM health_exact)
ORDER BY risk_score DESC NULLS LAST, arr_usd DESC NULLS LAST
