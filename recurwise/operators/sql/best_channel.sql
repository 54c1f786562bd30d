-- needs: invoice_monthly health_exact channel_acquisition channel_activation channel_efficiency signup_tier
SELECT * FROM signup_tier
ORDER BY ninety_day_activation_pct DESC NULLS LAST, new_accounts DESC NULLS LAST, cac_proxy_usd ASC NULLS LAST,
         cohort_month ASC NULLS LAST, region ASC NULLS LAST, acquisition_channel ASC NULLS LAST
LIMIT 1
