-- needs: account_months
-- The five terms of the risk score per account-month, exact decimals.
SELECT *,
       CASE WHEN prior_seats > active_seats THEN CAST(prior_seats - active_seats AS DECIMAL(20, 0)) * 0.45 ELSE 0 END AS p1,
       CAST(support_tickets AS DECIMAL(20, 0)) * CASE WHEN support_tickets >= 8 THEN 1.8 ELSE 0.9 END AS p2,
       CASE WHEN csat_score < 72 THEN (72 - csat_score) * 1.2 ELSE 0 END AS p3,
       CASE WHEN renewal_due_in_days <= 90 THEN 18 ELSE 0 END AS p4,
       CASE WHEN util_bp < 4500 THEN 14 ELSE 0 END AS p5
FROM account_months
