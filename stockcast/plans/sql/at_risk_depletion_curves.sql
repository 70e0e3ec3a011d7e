WITH at_risk AS (
    SELECT shop_id, run_date, item_id, forecast_date, current_stock, sum_weather
    FROM cumulative_forecasts
    JOIN first_counts USING (shop_id, run_date, item_id)
    QUALIFY bool_or(sum_weather >= current_stock AND forecast_date <= run_date + 13)
        OVER (PARTITION BY shop_id, run_date, item_id)
)
SELECT shop_id, run_date, item_id, forecast_date AS curve_date,
       greatest(current_stock - sum_weather, 0)::DECIMAL(18, 1) AS remaining
FROM at_risk
UNION
SELECT shop_id, run_date, item_id, run_date - 1, current_stock::DECIMAL(18, 1) FROM at_risk
