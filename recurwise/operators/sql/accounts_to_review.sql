-- needs: invoice_monthly health_exact risk_exact at_risk_accounts
SELECT account_id, account_name, region, arr_usd, risk_score, renewal_due_in_days FROM at_risk_accounts
ORDER BY risk_score DESC NULLS LAST, arr_usd DESC NULLS LAST, account_id ASC NULLS FIRST
LIMIT 25
