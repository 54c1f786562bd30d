-- needs: invoice_monthly health_exact renewal_signals_exact revenue_bridge region_scorecard segment_performance renewal_buckets
WITH b AS (
    SELECT metric_month, CAST(ending_arr_usd AS DECIMAL(38, 2)) AS e,
           CAST(new_arr_usd AS DECIMAL(38, 2)) + CAST(expansion_arr_usd AS DECIMAL(38, 2))
           - CAST(contraction_arr_usd AS DECIMAL(38, 2)) - CAST(churn_arr_usd AS DECIMAL(38, 2)) AS net
    FROM revenue_bridge
), r AS (SELECT metric_month, sum(CAST(arr_usd AS DECIMAL(38, 2))) AS s FROM region_scorecard GROUP BY 1),
   g AS (SELECT metric_month, sum(CAST(arr_usd AS DECIMAL(38, 2))) AS s FROM segment_performance GROUP BY 1),
   u AS (SELECT metric_month, sum(CAST(arr_due_usd AS DECIMAL(38, 2))) AS s FROM renewal_buckets GROUP BY 1)
SELECT b.metric_month, CAST(b.e AS DOUBLE) AS ending_arr_usd,
       CAST(b.e - (lag(b.e) OVER (ORDER BY b.metric_month) + b.net) AS DOUBLE) AS bridge_gap_usd,
       CAST(b.e - coalesce(r.s, 0) AS DOUBLE) AS region_gap_usd,
       CAST(b.e - coalesce(g.s, 0) AS DOUBLE) AS segment_gap_usd,
       CAST(b.e - coalesce(u.s, 0) AS DOUBLE) AS renewal_gap_usd
FROM b LEFT JOIN r USING (metric_month) LEFT JOIN g USING (metric_month) LEFT JOIN u USING (metric_month)
ORDER BY 1
