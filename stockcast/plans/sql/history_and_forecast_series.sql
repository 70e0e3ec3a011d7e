WITH latest AS (
    SELECT * FROM issued_forecasts QUALIFY run_date = max(run_date) OVER (PARTITION BY shop_id)
)
SELECT shop_id, item_id, sale_date AS series_date, 'history' AS segment, daily_demand,
       if(count(*) OVER week >= 4, avg(daily_demand) OVER week, NULL) AS rolling_mean,
       NULL::DECIMAL(9, 1) AS forecast_baseline, NULL::DECIMAL(9, 1) AS forecast_weather
FROM item_days
JOIN (SELECT DISTINCT shop_id, item_id, run_date FROM latest) USING (shop_id, item_id)
WHERE sale_date < run_date
WINDOW week AS (
    PARTITION BY shop_id, item_id ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
)
UNION ALL
SELECT shop_id, item_id, forecast_date, 'forecast', NULL, NULL, forecast_baseline, forecast_weather
FROM latest
