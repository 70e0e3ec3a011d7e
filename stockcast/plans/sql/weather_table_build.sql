WITH live AS (
    SELECT shop_id, weather_date, temp_avg, temp_avg AS temp_min, temp_avg AS temp_max,
           precipitation, condition_text, 'live' AS source_name
    FROM stream_weather_upsert
    WHERE weather_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-10'
    QUALIFY count(*) OVER (PARTITION BY shop_id) = 831
)
SELECT * FROM live
UNION ALL BY NAME
SELECT *
FROM weather_days
WHERE weather_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-10'
  AND shop_id NOT IN (SELECT shop_id FROM live)
