SELECT shop_id, run_date, item_id, f.item_name, forecast_date, day_no,
       forecast_baseline, forecast_weather,
       greatest(current_stock - sum_baseline, 0)::DECIMAL(18, 1) AS remaining_baseline,
       greatest(current_stock - sum_weather, 0)::DECIMAL(18, 1) AS remaining_weather
FROM cumulative_forecasts f
JOIN last_counts USING (shop_id, run_date, item_id)
