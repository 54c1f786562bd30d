SELECT spend_month, region, channel,
       CAST(sum(spend_usd) AS DOUBLE) AS spend_usd,
       CAST(sum(leads_generated) AS BIGINT) AS leads_generated,
       CAST(sum(sql_generated) AS BIGINT) AS sql_generated
FROM raw_marketing_spend
WHERE regexp_full_match(spend_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY 1, 2, 3
