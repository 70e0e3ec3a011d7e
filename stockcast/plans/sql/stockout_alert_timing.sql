SELECT shop_id, run_date, item_id, current_stock, days_baseline, days_weather,
       min(day_no) FILTER (sold >= current_stock) AS days_actual,
       CASE sign(abs(coalesce(days_weather, beyond) - coalesce(days_actual, beyond))
                 - abs(coalesce(days_baseline, beyond) - coalesce(days_actual, beyond)))
            WHEN -1 THEN 'weather' WHEN 1 THEN 'baseline' ELSE 'tie' END AS closer_model
FROM stockout_summary
JOIN (
    SELECT c.shop_id, c.run_date, c.item_id, day_no, beyond, coalesce(sum(daily_demand), 0) AS sold
    FROM (
        SELECT shop_id, run_date, item_id, window_start, max(day_no) + 1 AS beyond,
               unnest(range(1, max(day_no) + 1))::INTEGER AS day_no
        FROM cumulative_forecasts
        GROUP BY shop_id, run_date, item_id, window_start
    ) c
    LEFT JOIN item_days d
        ON d.shop_id = c.shop_id AND d.item_id = c.item_id
        AND d.sale_date >= window_start AND d.sale_date < window_start + day_no
    GROUP BY ALL
) USING (shop_id, run_date, item_id)
GROUP BY shop_id, run_date, item_id, current_stock, days_baseline, days_weather, beyond
