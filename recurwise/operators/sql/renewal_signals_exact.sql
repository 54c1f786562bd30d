-- needs: invoice_monthly health_exact
SELECT metric_month, account_id, account_name, region, segment, arr_usd, util_bp, feature_adoption_pct, csat_score,
       support_tickets, renewal_due_in_days,
       CASE WHEN renewal_due_in_days <= 30 THEN '0-30 days'
            WHEN renewal_due_in_days <= 60 THEN '31-60 days'
            WHEN renewal_due_in_days <= 90 THEN '61-90 days'
            WHEN renewal_due_in_days <= 180 THEN '91-180 days'
            ELSE '181+ days' END AS renewal_window,
       CASE WHEN util_bp < 4500 OR feature_adoption_pct < 0.4 OR csat_score < 72 OR support_tickets >= 8 THEN 1 ELSE 0 END
           AS intervention_flag
FROM health_exact WHERE active_flag = 1
