SELECT shop_id, item_name, point_no, round(b, 9) AS slope, round(a, 9) AS intercept,
       round(low + point_no * step, 9) AS grid_temp,
       round(a + b * (low + point_no * step), 9) AS fitted_demand
FROM (
    SELECT shop_id, item_name, unnest(range(60))::INTEGER AS point_no,
           regr_intercept(daily_demand, temp_avg) AS a, regr_slope(daily_demand, temp_avg) AS b,
           min(temp_avg) AS low, (max(temp_avg) - min(temp_avg)) / 59 AS step
    FROM modeling_table_build
    GROUP BY shop_id, item_name
    HAVING count(DISTINCT temp_avg) >= 2
)
