-- The item-days that the models learn from, with their weather.
SELECT d.*, w.temp_avg, w.precipitation
FROM item_days d
LEFT JOIN weather_days w ON w.shop_id = d.shop_id AND w.weather_date = d.sale_date
WHERE d.sale_date BETWEEN DATE '2024-01-01' AND DATE '2026-03-27'
