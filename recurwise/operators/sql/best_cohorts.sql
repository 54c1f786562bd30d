-- needs: invoice_monthly health_exact cohort_retention
SELECT cohort_month, retention_pct FROM cohort_retention WHERE months_since_signup = 6
ORDER BY retention_pct DESC NULLS LAST, cohort_month ASC NULLS FIRST
