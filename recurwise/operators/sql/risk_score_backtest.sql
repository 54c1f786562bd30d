-- needs: account_months risk_points
WITH s AS (
    SELECT r.*, EXISTS (SELECT 1 FROM account_months c WHERE c.account_id = r.account_id AND c.i - r.i BETWEEN 1 AND 3
                        AND c.prior_arr > 0 AND c.arr_usd = 0) AS churned
    FROM risk_points r WHERE r.active_flag = 1 AND r.i + 3 <= (SELECT max(i) FROM account_months)
)
SELECT CAST(floor(round(p1 + p2 + p3 + p4 + p5, 1) / 10) * 10 AS INT) AS score_band,
       count(*) AS account_months, count(*) FILTER (churned) AS churned_account_months,
       ((2 * count(*) FILTER (churned) * 10000 + count(*)) // (2 * count(*))) / 10000 AS churn_rate,
       CAST(sum(arr_usd) AS DOUBLE) AS arr_usd, CAST(coalesce(sum(arr_usd) FILTER (churned), 0) AS DOUBLE) AS churned_arr_usd
FROM s GROUP BY 1 ORDER BY score_band
