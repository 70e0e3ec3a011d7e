SELECT shop_id, run_date, item_name, count(*) AS n_days,
       (round(sum(10 * forecast_baseline)::BIGINT / n_days) / 10)::DECIMAL(18, 1) AS avg_baseline,
       (round(sum(10 * forecast_weather)::BIGINT / n_days) / 10)::DECIMAL(18, 1) AS avg_weather
FROM issued_forecasts
WHERE item_name IS NOT NULL
GROUP BY shop_id, run_date, item_name
