SELECT * FROM raw_accounts WHERE account_id IS NOT NULL
