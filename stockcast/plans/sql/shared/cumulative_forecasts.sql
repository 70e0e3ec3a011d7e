-- Every issued forecast row with its running totals and its run's window.
SELECT *,
       (forecast_date - window_start + 1)::INTEGER AS day_no,
       max(item_rows) OVER (PARTITION BY shop_id, run_date)::INTEGER AS horizon
FROM (
    SELECT *,
           sum(forecast_baseline) OVER so_far AS sum_baseline,
           sum(forecast_weather) OVER so_far AS sum_weather,
           count(*) OVER (PARTITION BY shop_id, run_date, item_id) AS item_rows,
           min(forecast_date) OVER (PARTITION BY shop_id, run_date) AS window_start
    FROM issued_forecasts
    WINDOW so_far AS (PARTITION BY shop_id, run_date, item_id ORDER BY forecast_date)
)
