SELECT shop_id, item_name, count(temp_avg) AS n_temp, count(precipitation) AS n_precip,
       CASE WHEN count(DISTINCT temp_avg) > 1
             AND count(DISTINCT daily_demand) FILTER (temp_avg IS NOT NULL) > 1
            THEN round(corr(daily_demand, temp_avg), 3) END AS r_temp,
       CASE WHEN count(DISTINCT precipitation) > 1
             AND count(DISTINCT daily_demand) FILTER (precipitation IS NOT NULL) > 1
            THEN round(corr(daily_demand, precipitation), 3) END AS r_precip
FROM modeling_table_build
GROUP BY ALL
