-- needs: invoice_monthly health_exact revenue_bridge
SELECT * FROM revenue_bridge
WHERE new_arr_usd < 0 OR expansion_arr_usd < 0 OR contraction_arr_usd < 0 OR churn_arr_usd < 0
