SELECT shop_id, item_name, count(transaction_id) AS n_transactions,
       count(transaction_id) FILTER (isodow(sale_date) >= 6) AS n_weekend
FROM till_rows
WHERE starts_with(source_file, 'sales_') AND ends_with(source_file, '_2026.csv')
  AND item_name IS NOT NULL
GROUP BY ALL
