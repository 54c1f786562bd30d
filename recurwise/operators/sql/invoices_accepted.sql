SELECT * FROM raw_invoices WHERE account_id IS NOT NULL AND invoice_date IS NOT NULL
