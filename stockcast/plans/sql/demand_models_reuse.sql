SELECT shop_id, item_id, if(is_early, 'reused', 'fitted') AS action,
       count(*) AS n_days, max(sale_date) AS trained_through
FROM (
    SELECT *, count(*) FILTER (sale_date <= DATE '2026-02-27')
                  OVER (PARTITION BY shop_id, item_id) >= 2 AS is_early
    FROM history_days
)
WHERE sale_date <= DATE '2026-02-27' OR NOT is_early
GROUP BY ALL
HAVING count(*) >= 2
