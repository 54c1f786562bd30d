-- needs: invoice_monthly health_exact
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, region, acquisition_channel,
       CAST(count(DISTINCT CASE WHEN active_flag = 1 AND util_bp >= 5500 THEN account_id END) AS BIGINT) AS activated_accounts
FROM health_exact
WHERE signup_date IS NOT NULL AND month_idx - signup_idx <= 2
GROUP BY 1, 2, 3
