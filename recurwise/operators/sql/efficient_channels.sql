-- needs: invoice_monthly health_exact channel_acquisition channel_activation channel_efficiency
SELECT cohort_month, region, acquisition_channel, spend_usd, new_accounts, activated_accounts, cac_proxy_usd,
       ninety_day_activation_pct
FROM channel_efficiency WHERE new_accounts > 0
ORDER BY ninety_day_activation_pct DESC NULLS LAST, cac_proxy_usd ASC NULLS FIRST, cohort_month ASC NULLS FIRST,
         region ASC NULLS FIRST, acquisition_channel ASC NULLS FIRST
