SELECT a.*, coalesce(n_daily_rows, 0) AS n_daily_rows, coalesce(n_days, 0) AS n_days,
       coalesce(n_days * n_sold_items, 0) AS grid_size
FROM (
    SELECT shop_id, count(*) AS n_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
           count(DISTINCT item_id) AS n_items
    FROM till_rows
    GROUP BY ALL
) a
LEFT JOIN (
    SELECT shop_id, count(*) AS n_daily_rows, count(DISTINCT sale_date) AS n_days,
           count(DISTINCT item_id) AS n_sold_items
    FROM daily_rows
    GROUP BY ALL
) USING (shop_id)
