-- Every issued forecast row with forecast minus actual demand.
SELECT f.*,
       f.forecast_baseline - coalesce(d.daily_demand, 0) AS miss_baseline,
       f.forecast_weather - coalesce(d.daily_demand, 0) AS miss_weather
FROM issued_forecasts f
LEFT JOIN item_days d
    ON d.shop_id = f.shop_id AND d.item_id = f.item_id AND d.sale_date = f.forecast_date
