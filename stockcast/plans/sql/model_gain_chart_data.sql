SELECT shop_id, run_date, item_id, delta_mae, delta_mae > 0 AS is_gain, weather_helps,
       row_number() OVER (PARTITION BY shop_id, run_date ORDER BY delta_mae DESC, item_id)::INTEGER
           AS bar_position
FROM model_evaluation_report
