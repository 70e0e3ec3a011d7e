SELECT shop_id, item_name, sum(daily_demand)::BIGINT AS total_sold, count(*) AS n_days,
       (round(10 * total_sold / n_days) / 10)::DECIMAL(18, 1) AS avg_per_day,
       min(daily_demand) AS min_day, max(daily_demand) AS max_day,
       row_number() OVER (PARTITION BY shop_id ORDER BY total_sold DESC, item_name)::INTEGER
           AS sales_rank
FROM daily_rows
GROUP BY shop_id, item_name
