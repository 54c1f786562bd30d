-- needs: invoice_monthly health_exact renewal_signals_exact cohort_retention revenue_bridge segment_performance renewal_buckets
WITH c AS (
    SELECT 'check_retention_bounds' AS check_name, count(*) AS n FROM cohort_retention WHERE retention_pct > 1.0
    UNION ALL
    SELECT 'check_negative_movements', count(*) FROM revenue_bridge
    WHERE new_arr_usd < 0 OR expansion_arr_usd < 0 OR contraction_arr_usd < 0 OR churn_arr_usd < 0
    UNION ALL
    SELECT 'check_segment_coverage', count(*) FROM segment_performance
    WHERE metric_month = (SELECT max(metric_month) FROM segment_performance) AND active_accounts = 0
    UNION ALL
    SELECT 'check_intervention_counts', count(*) FROM renewal_buckets WHERE intervention_accounts > accounts_due
)
SELECT check_name, CAST(n AS BIGINT) AS violation_rows, n = 0 AS passed FROM c
