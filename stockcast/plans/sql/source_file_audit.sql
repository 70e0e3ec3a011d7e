SELECT shop_id, source_file,
       count(*) AS n_rows,
       count(*) FILTER (sale_date IS NULL OR item_id IS NULL OR item_name IS NULL) AS n_incomplete,
       count(transaction_id) - count(DISTINCT transaction_id) AS n_repeated_ids,
       count(*) FILTER (received_at::DATE > sale_date) AS n_late,
       min(sale_date) AS first_date,
       max(sale_date) AS last_date
FROM till_rows
GROUP BY ALL
