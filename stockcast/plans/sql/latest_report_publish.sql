SELECT shop_id, run_date, window_start, window_end, horizon,
       count(*) FILTER (status = 'ALERT') AS n_alert,
       count(*) FILTER (status = 'Caution') AS n_caution,
       count(*) FILTER (status = 'OK') AS n_ok,
       max(item_id) FILTER (risk_rank = 1) AS first_item_id
FROM (
    SELECT shop_id, run_date, window_start, horizon, max(forecast_date) AS window_end
    FROM cumulative_forecasts
    GROUP BY shop_id, run_date, window_start, horizon
    QUALIFY run_date = max(run_date) OVER (PARTITION BY shop_id)
)
LEFT JOIN at_risk_report USING (shop_id, run_date)
GROUP BY ALL
