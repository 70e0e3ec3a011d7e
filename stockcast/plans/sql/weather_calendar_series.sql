SELECT shop_id, weather_date,
       if(weather_date >= DATE '2026-03-28', 'forecast', 'history') AS window_name,
       source_name IS NULL AS is_missing,
       temp_min, temp_avg, temp_max, precipitation,
       CASE WHEN precipitation > 8 THEN 'Heavy Rain/Snow'
            WHEN precipitation > 1.5 THEN 'Light Rain/Snow'
            WHEN precipitation <= 1.5 THEN 'Dry' END AS precipitation_class
FROM (
    SELECT shop_id, DATE '2024-01-01' + unnest(range(831))::INTEGER AS weather_date
    FROM (SELECT DISTINCT shop_id FROM weather_days)
)
LEFT JOIN weather_days USING (shop_id, weather_date)
