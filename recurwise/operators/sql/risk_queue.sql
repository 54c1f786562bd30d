-- needs: invoice_monthly health_exact risk_exact at_risk_accounts
SELECT * FROM at_risk_accounts
ORDER BY risk_score DESC NULLS LAST, arr_usd DESC NULLS LAST, account_id ASC NULLS LAST
LIMIT 10
