SELECT shop_id, count(*) AS n_days,
       min(weather_date) AS first_date, max(weather_date) AS last_date,
       min(temp_avg) AS lowest_temp, max(temp_avg) AS highest_temp,
       count(*) FILTER (precipitation > 0) AS rainy_days,
       100 * rainy_days / n_days AS rainy_percent,
       first(source_name ORDER BY weather_date) AS first_source
FROM weather_days
GROUP BY shop_id
