SELECT shop_id, strftime(sale_date, '%Y-W%W') AS week_label,
       sum(daily_demand)::BIGINT AS total_demand,
       (round(10 * sum(daily_demand) / count(*)) / 10)::DECIMAL(18, 1) AS avg_daily_demand
FROM daily_rows
WHERE sale_date >= DATE '2026-02-28'
GROUP BY ALL
