SELECT shop_id, run_date, item_id,
       row_number() OVER (PARTITION BY shop_id, run_date ORDER BY days_weather, item_id)::INTEGER
           AS risk_rank,
       item_name, current_stock AS on_hand, days_weather AS days_left, label_weather AS days_label,
       CASE WHEN days_left <= 5 THEN 'ALERT' WHEN days_left <= 10 THEN 'Caution' ELSE 'OK' END
           AS status
FROM stockout_summary
