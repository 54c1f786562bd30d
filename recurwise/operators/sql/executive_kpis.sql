-- needs: invoice_monthly health_exact region_scorecard segment_performance revenue_bridge
WITH latest AS (SELECT max(metric_month) AS m FROM region_scorecard),
     lb AS (SELECT * FROM revenue_bridge WHERE metric_month = (SELECT max(metric_month) FROM revenue_bridge))
SELECT (SELECT m FROM latest) AS latest_month,
       (SELECT CAST(count(DISTINCT region) AS BIGINT) FROM region_scorecard) AS regions_tracked,
       (SELECT CAST(count(DISTINCT segment) AS BIGINT) FROM segment_performance) AS segments_tracked,
       CAST(sum(active_accounts) AS BIGINT) AS active_accounts,
       CAST(sum(CAST(arr_usd AS DECIMAL(38, 2))) AS DOUBLE) AS current_arr_usd,
       CAST(sum(CAST(renewal_exposure_usd AS DECIMAL(38, 2))) AS DOUBLE) AS renewal_exposure_usd,
       (SELECT max(new_arr_usd) FROM lb) AS latest_new_arr_usd,
       (SELECT max(churn_arr_usd) FROM lb) AS latest_churn_arr_usd
FROM region_scorecard WHERE metric_month = (SELECT m FROM latest)
