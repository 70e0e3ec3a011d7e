SELECT shop_id, driver, count(reading) AS n_pairs,
       CASE WHEN count(DISTINCT reading) > 1
             AND count(DISTINCT daily_demand) FILTER (reading IS NOT NULL) > 1
            THEN round(corr(daily_demand, reading), 3) END AS pearson_r
FROM (
    SELECT shop_id, daily_demand,
           unnest(['temp_avg', 'temp_min', 'temp_max', 'precipitation']) AS driver,
           unnest([temp_avg, temp_min, temp_max, precipitation]) AS reading
    FROM modeling_table_build
)
GROUP BY ALL
