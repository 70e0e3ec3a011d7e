SELECT shop_id, sale_date, item_id, item_name, daily_demand,
       source_name IS NOT NULL AS has_weather, temp_avg, precipitation
FROM modeling_table_build
