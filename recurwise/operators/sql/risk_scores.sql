-- needs: invoice_monthly health_exact risk_exact
SELECT metric_month, account_id, CAST(risk_dec AS DOUBLE) AS risk_score FROM risk_exact
