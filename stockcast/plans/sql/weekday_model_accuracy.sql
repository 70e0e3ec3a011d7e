SELECT shop_id, item_id, count(*) AS n_days,
       round(avg(abs(base - daily_demand)), 9) AS mae_baseline,
       round(sqrt(avg((base - daily_demand) ** 2)), 9) AS rmse_baseline,
       round(avg(abs(lifted - daily_demand)), 9) AS mae_weather,
       round(sqrt(avg((lifted - daily_demand) ** 2)), 9) AS rmse_weather,
       round(avg(abs(base - daily_demand) - abs(lifted - daily_demand)), 9) AS delta_mae
FROM (
    SELECT shop_id, item_id, daily_demand,
           avg(daily_demand) OVER (PARTITION BY shop_id, item_id, isodow(sale_date)) AS base,
           base * (1 + coalesce(
               temp_effect * (temp_avg - temp_mean) + precip_effect * (precipitation - precip_mean),
               0
           )) AS lifted
    FROM history_days
    JOIN weather_slopes USING (shop_id, item_id)
)
GROUP BY ALL
