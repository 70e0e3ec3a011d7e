SELECT run_date, item_id, count(*) AS n_shops,
       count(*) FILTER (status = 'ALERT') AS n_alert,
       count(*) FILTER (status = 'Caution') AS n_caution,
       sum(greatest(total - on_hand, 0))::DECIMAL(18, 1) AS units_short,
       min(days_left) AS earliest_day,
       first(shop_id ORDER BY days_left, shop_id) FILTER (days_left IS NOT NULL) AS earliest_shop_id
FROM at_risk_report
JOIN (
    SELECT shop_id, run_date, item_id, sum(forecast_weather) AS total
    FROM issued_forecasts
    GROUP BY ALL
) USING (shop_id, run_date, item_id)
GROUP BY ALL
