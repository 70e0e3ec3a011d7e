SELECT shop_id, run_date,
       count(*) FILTER (weather_helps = 'Yes') AS n_yes,
       count(*) FILTER (weather_helps = 'Marginal') AS n_marginal,
       count(*) FILTER (weather_helps = 'No') AS n_no,
       first(item_id ORDER BY delta_mae DESC, item_id) AS top_item_id,
       max(delta_mae) AS top_delta_mae,
       string_agg(printf('%s (%+dd)', name, day_shift), ', ' ORDER BY abs(day_shift) DESC, item_id)
           FILTER (day_shift <> 0) AS shifted_items,
       string_agg(name, ', ' ORDER BY delta_mae DESC, item_id)
           FILTER (weather_helps = 'No') AS no_benefit_items
FROM model_evaluation_report
JOIN (
    SELECT shop_id, run_date, item_id,
           coalesce(first(item_name ORDER BY forecast_date), item_id) AS name
    FROM issued_forecasts
    GROUP BY shop_id, run_date, item_id
) USING (shop_id, run_date, item_id)
GROUP BY ALL
