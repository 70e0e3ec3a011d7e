SELECT m.*, days_left, risk_rank AS urgency_rank,
       row_number() OVER (
           PARTITION BY shop_id, run_date ORDER BY round(avg_weather, 9) DESC, item_id
       )::INTEGER AS demand_rank
FROM (
    SELECT shop_id, run_date, item_id, count(*)::INTEGER AS n_days,
           avg(forecast_baseline)::DOUBLE AS avg_baseline,
           avg(forecast_weather)::DOUBLE AS avg_weather
    FROM issued_forecasts
    GROUP BY ALL
) m
JOIN at_risk_report USING (shop_id, run_date, item_id)
