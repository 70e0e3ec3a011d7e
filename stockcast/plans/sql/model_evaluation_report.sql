SELECT e.*,
       CASE WHEN delta_mae > 0.5 THEN 'Yes' WHEN delta_mae > 0 THEN 'Marginal' ELSE 'No' END
           AS weather_helps,
       current_stock, days_baseline, days_weather, day_shift
FROM (
    SELECT shop_id, run_date, item_id,
           (round(sum(abs(b)) / count(*)) / 100)::DECIMAL(18, 2) AS mae_baseline,
           (round(sqrt(sum(b * b) / count(*))) / 100)::DECIMAL(18, 2) AS rmse_baseline,
           (round(sum(abs(w)) / count(*)) / 100)::DECIMAL(18, 2) AS mae_weather,
           (round(sqrt(sum(w * w) / count(*))) / 100)::DECIMAL(18, 2) AS rmse_weather,
           (round(sum(abs(b) - abs(w)) / count(*)) / 100)::DECIMAL(18, 2) AS delta_mae
    FROM (
        SELECT *, (100 * miss_baseline)::HUGEINT AS b, (100 * miss_weather)::HUGEINT AS w
        FROM forecast_misses
    )
    GROUP BY ALL
) e
LEFT JOIN stockout_summary USING (shop_id, run_date, item_id)
