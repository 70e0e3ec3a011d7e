SELECT shop_id, run_date, item_id,
       least(days_baseline, horizon + 1) AS bar_baseline,
       least(days_weather, horizon + 1) AS bar_weather,
       bar_weather = horizon + 1 AS at_ceiling,
       CASE WHEN days_weather <= 7 THEN 'red' WHEN days_weather <= 11 THEN 'orange' ELSE 'green' END
           AS band
FROM stockout_summary
