SELECT shop_id, item_id, sale_date, coalesce(d.daily_demand, 0) AS daily_demand,
       d.daily_demand IS NOT NULL AS is_observed,
       monthname(sale_date) AS month_name, dayname(sale_date) AS day_name,
       dayofyear(sale_date)::INTEGER AS day_of_year, isodow(sale_date) >= 6 AS is_weekend
FROM (
    SELECT shop_id, item_id,
           unnest(generate_series(min(sale_date), DATE '2026-03-27', INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM history_days
    GROUP BY shop_id, item_id
)
LEFT JOIN history_days d USING (shop_id, item_id, sale_date)
