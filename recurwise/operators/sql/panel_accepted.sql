-- Panel rows accepted by validation: well-formed month and an account id, values as stored.
SELECT * FROM raw_monthly_lifecycle_metrics
WHERE regexp_full_match(metric_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND account_id IS NOT NULL
