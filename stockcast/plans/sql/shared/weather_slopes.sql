-- Each item's unrounded weather effects, from the simple slopes among lift and both measures.
SELECT shop_id, item_id, coalesce(n_days, 0) AS n_days, temp_mean, precip_mean,
       if(is_firm, (lift_on_t - lift_on_p * p_on_t) / (1 - p_on_t * t_on_p), 0) AS temp_effect,
       if(is_firm, (lift_on_p - lift_on_t * t_on_p) / (1 - p_on_t * t_on_p), 0) AS precip_effect
FROM (SELECT DISTINCT shop_id, item_id FROM history_days)
LEFT JOIN (
    SELECT shop_id, item_id, count(*) AS n_days, avg(t) AS temp_mean, avg(p) AS precip_mean,
           regr_slope(lift, t) AS lift_on_t, regr_slope(lift, p) AS lift_on_p,
           regr_slope(p, t) AS p_on_t, regr_slope(t, p) AS t_on_p,
           count(*) >= 3 AND count(DISTINCT t) > 1 AND count(DISTINCT p) > 1
               AND corr(t, p) ** 2 <= 0.999999 AS is_firm
    FROM (
        SELECT shop_id, item_id, temp_avg AS t, precipitation AS p,
               avg(daily_demand) OVER (PARTITION BY shop_id, item_id, isodow(sale_date)) AS base,
               daily_demand / base - 1 AS lift
        FROM history_days
    )
    WHERE base > 0 AND t IS NOT NULL AND p IS NOT NULL
    GROUP BY shop_id, item_id
) USING (shop_id, item_id)
