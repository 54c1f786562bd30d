-- needs: invoice_monthly health_exact
-- Risk score per fact row in exact decimals, tenths rounded half away from zero.
SELECT *,
       round(
           (CASE WHEN coalesce(prior_active_seats, 0) > active_seats
                 THEN CAST(coalesce(prior_active_seats, 0) - active_seats AS DECIMAL(20, 0)) * 0.45 ELSE 0 END)
         + (CASE WHEN support_tickets >= 8 THEN CAST(support_tickets AS DECIMAL(20, 0)) * 1.8
                 ELSE CAST(support_tickets AS DECIMAL(20, 0)) * 0.9 END)
         + (CASE WHEN csat_score < 72 THEN (72 - csat_score) * 1.2 ELSE 0 END)
         + (CASE WHEN renewal_due_in_days <= 90 THEN 18 ELSE 0 END)
         + (CASE WHEN util_bp < 4500 THEN 14 ELSE 0 END), 1) AS risk_dec
FROM health_exact
