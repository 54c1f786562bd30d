-- needs: invoice_monthly health_exact renewal_signals_exact renewal_buckets
SELECT * FROM renewal_buckets WHERE intervention_accounts > accounts_due
