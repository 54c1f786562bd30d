-- needs: invoice_monthly health_exact renewal_signals_exact renewal_buckets
SELECT metric_month, region, segment, renewal_window, accounts_due, arr_due_usd, intervention_accounts
FROM renewal_buckets WHERE metric_month = (SELECT max(metric_month) FROM renewal_buckets)
ORDER BY intervention_accounts DESC NULLS LAST, arr_due_usd DESC NULLS LAST, region ASC NULLS FIRST,
         segment ASC NULLS FIRST, renewal_window ASC NULLS FIRST
