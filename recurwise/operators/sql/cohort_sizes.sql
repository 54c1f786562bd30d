-- needs: invoice_monthly health_exact
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, CAST(count(DISTINCT account_id) AS BIGINT) AS cohort_size
FROM health_exact
GROUP BY 1
