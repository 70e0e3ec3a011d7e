SELECT shop_id, run_date, item_id, day_no, daily_demand,
       list_reduce(
           list_prepend(current_stock::BIGINT, list(daily_demand) OVER so_far),
           lambda units, sold: greatest(units - sold, 0)
       ) AS remaining
FROM (
    SELECT s.*, coalesce(d.daily_demand, 0) AS daily_demand
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS day_no FROM last_counts) s
    LEFT JOIN item_days d
        ON d.shop_id = s.shop_id AND d.item_id = s.item_id AND d.sale_date = run_date + day_no - 1
    WHERE run_date < DATE '2026-03-28'
)
WINDOW so_far AS (PARTITION BY shop_id, run_date, item_id ORDER BY day_no)
