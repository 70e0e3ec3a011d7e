SELECT shop_id, run_date, item_id, s.item_name, current_stock, horizon,
       min(day_no) FILTER (sum_baseline >= current_stock) AS days_baseline,
       min(day_no) FILTER (sum_weather >= current_stock) AS days_weather,
       coalesce(days_baseline::VARCHAR, '>' || horizon) AS label_baseline,
       coalesce(days_weather::VARCHAR, '>' || horizon) AS label_weather,
       days_weather - days_baseline AS day_shift
FROM cumulative_forecasts
JOIN last_counts s USING (shop_id, run_date, item_id)
GROUP BY shop_id, run_date, item_id, s.item_name, current_stock, horizon
