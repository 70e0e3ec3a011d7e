SELECT b.shop_id, b.item_id, b.forecast_date,
       (floor(10 * greatest(weekday_mean, 0) + 0.50000001) / 10)::DECIMAL(18, 1)
           AS forecast_baseline,
       (floor(10 * greatest(weekday_mean * (1 + coalesce(
           temp_effect * (temp_avg - temp_mean) + precip_effect * (precipitation - precip_mean), 0
       )), 0) + 0.50000001) / 10)::DECIMAL(18, 1) AS forecast_weather
FROM (
    SELECT *, DATE '2026-03-28' + unnest(range(14))::INTEGER AS forecast_date
    FROM weekday_baseline_fit
) b
JOIN weather_slopes USING (shop_id, item_id)
LEFT JOIN weather_days w ON w.shop_id = b.shop_id AND w.weather_date = b.forecast_date
WHERE isodow(b.forecast_date) = b.weekday_no
