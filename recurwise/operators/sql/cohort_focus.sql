-- needs: invoice_monthly health_exact cohort_retention
SELECT * FROM cohort_retention
WHERE months_since_signup = (SELECT max(months_since_signup) FROM cohort_retention WHERE months_since_signup IN (6, 9, 12))
ORDER BY retention_pct ASC NULLS LAST, cohort_month ASC NULLS LAST
LIMIT 5
