SELECT shop_id, item_id,
       first(item_name ORDER BY sale_date, item_name) AS item_name,
       min(sale_date) AS first_date,
       max(sale_date) AS last_date,
       count(DISTINCT item_name) AS n_names
FROM complete_sales
GROUP BY shop_id, item_id
