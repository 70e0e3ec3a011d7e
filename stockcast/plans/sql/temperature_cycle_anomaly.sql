SELECT shop_id, date_trunc('month', weather_date)::DATE AS month_start, count(*) AS n_days,
       avg(standard) AS mean_cycle,
       avg(temp_avg - standard) AS mean_anomaly,
       max(abs(temp_avg - standard)) AS max_abs_anomaly
FROM (
    SELECT *, 10 - 13 * cos(2 * pi() * dayofyear(weather_date) / 365) AS standard FROM weather_days
)
WHERE temp_avg IS NOT NULL
GROUP BY ALL
