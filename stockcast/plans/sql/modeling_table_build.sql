SELECT d.*, temp_avg, temp_min, temp_max, precipitation, condition_text, source_name
FROM daily_rows d
LEFT JOIN weather_days w
    ON w.shop_id = d.shop_id AND w.weather_date = d.sale_date
    AND w.weather_date <= DATE '2026-03-27'
