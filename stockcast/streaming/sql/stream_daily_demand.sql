SELECT shop_id, sale_date, item_id, item_name, sum(units)::BIGINT AS daily_demand,
       count(*) AS n_rows, max(received_at) AS last_received_at
FROM complete_sales
GROUP BY ALL
