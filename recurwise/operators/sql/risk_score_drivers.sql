-- needs: invoice_monthly health_exact segment_performance account_months risk_points
SELECT r.account_id, CAST(round(p1 + p2 + p3 + p4 + p5, 1) AS DOUBLE) AS risk_score,
       CAST(p1 AS DOUBLE) AS seat_loss_points, CAST(p2 AS DOUBLE) AS ticket_points, CAST(p3 AS DOUBLE) AS satisfaction_points,
       CAST(p4 AS DOUBLE) AS renewal_points, CAST(p5 AS DOUBLE) AS utilization_points,
       CASE greatest(p1, p2, p3, p4, p5) WHEN 0 THEN NULL WHEN p1 THEN 'seat_loss_points' WHEN p2 THEN 'ticket_points'
            WHEN p3 THEN 'satisfaction_points' WHEN p4 THEN 'renewal_points' ELSE 'utilization_points' END AS main_driver,
       s.avg_feature_adoption_pct - CAST(r.feature_adoption_pct AS DOUBLE) AS adoption_gap_pct
FROM risk_points r LEFT JOIN segment_performance s ON s.metric_month = r.metric_month AND s.segment IS NOT DISTINCT FROM r.segment
WHERE r.active_flag = 1 AND r.i = (SELECT max(i) FROM account_months)
