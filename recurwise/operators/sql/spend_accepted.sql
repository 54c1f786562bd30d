SELECT * FROM raw_marketing_spend WHERE regexp_full_match(spend_month, '[0-9]{4}-(0[1-9]|1[0-2])')
