-- needs: invoice_monthly health_exact channel_acquisition channel_activation channel_efficiency
SELECT * FROM channel_efficiency
WHERE (CASE WHEN new_accounts >= 2 THEN 2 WHEN new_accounts > 0 THEN 1 END)
    = (SELECT max(CASE WHEN new_accounts >= 2 THEN 2 WHEN new_accounts > 0 THEN 1 END) FROM channel_efficiency)
