-- needs: invoice_monthly health_exact cohort_retention
SELECT * FROM cohort_retention WHERE retention_pct > 1.0
