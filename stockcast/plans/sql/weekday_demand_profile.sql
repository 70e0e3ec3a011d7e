SELECT w.shop_id, weekday_no, dayname(DATE '2023-12-31' + weekday_no) AS day_name,
       count(daily_demand) AS n_rows, sum(daily_demand) / nullif(n_rows, 0) AS avg_demand,
       coalesce(avg_demand = max(avg_demand) OVER (PARTITION BY w.shop_id), false) AS is_peak
FROM (SELECT DISTINCT shop_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday_no FROM daily_rows) w
LEFT JOIN daily_rows d ON d.shop_id = w.shop_id AND isodow(d.sale_date) = w.weekday_no
GROUP BY w.shop_id, weekday_no
