WITH p AS (
    SELECT account_id, count(*) FILTER (active_flag = 1) AS months, coalesce(sum(arr_usd) FILTER (active_flag = 1), 0) AS arr
    FROM (SELECT DISTINCT metric_month, account_id, active_flag, arr_usd FROM raw_monthly_lifecycle_metrics
          WHERE regexp_full_match(metric_month, '[0-9]{4}-(0[1-9]|1[0-2])')) GROUP BY 1
), i AS (SELECT account_id, coalesce(sum(amount_usd), 0) AS billed FROM (SELECT DISTINCT * FROM raw_invoices) GROUP BY 1),
c AS (
    -- Cents: a twelfth of the revenue, half a cent away from zero.
    SELECT a.account_id, coalesce(months, 0) AS months, CAST(coalesce(billed, 0) * 100 AS HUGEINT) AS billed,
           sign(coalesce(arr, 0)) * ((abs(CAST(coalesce(arr, 0) * 100 AS HUGEINT)) + 6) // 12) AS expected
    FROM raw_accounts a LEFT JOIN p USING (account_id) LEFT JOIN i USING (account_id)
    WHERE p.account_id IS NOT NULL OR i.account_id IS NOT NULL
)
SELECT account_id, months AS active_months, CAST(expected AS DOUBLE) / 100 AS expected_usd, CAST(billed AS DOUBLE) / 100 AS invoiced_usd,
       CAST(expected - billed AS DOUBLE) / 100 AS gap_usd,
       CASE WHEN expected <> 0 THEN CAST(sign(billed) * sign(expected) * ((2 * abs(billed) * 10000 + abs(expected)) // (2 * abs(expected))) AS DOUBLE) / 10000
       END AS billed_ratio
FROM c ORDER BY gap_usd DESC, account_id
