-- needs: invoice_monthly health_exact renewal_signals_exact risk_exact cohort_retention revenue_bridge region_scorecard channel_acquisition channel_activation channel_efficiency segment_performance renewal_buckets at_risk_accounts
SELECT 'mart_cohort_retention' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cohort_retention
UNION ALL SELECT 'mart_revenue_bridge', count(*) FROM revenue_bridge
UNION ALL SELECT 'mart_region_scorecard', count(*) FROM region_scorecard
UNION ALL SELECT 'mart_channel_efficiency', count(*) FROM channel_efficiency
UNION ALL SELECT 'mart_segment_performance', count(*) FROM segment_performance
UNION ALL SELECT 'mart_renewal_pipeline', count(*) FROM renewal_buckets
UNION ALL SELECT 'mart_at_risk_accounts', count(*) FROM at_risk_accounts
