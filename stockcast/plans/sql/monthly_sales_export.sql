SELECT year(sale_date)::INTEGER AS sale_year,
       month(sale_date)::INTEGER AS sale_month,
       lower(strftime(sale_date, 'sales_%b_%Y')) AS export_name,
       count(*) AS n_rows,
       count(DISTINCT shop_id) AS n_shops,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(*) - count(item_name) AS n_null_names,
       coalesce(sum(length(item_name)), 0)::BIGINT AS name_chars
FROM till_rows
WHERE sale_date IS NOT NULL
GROUP BY ALL
