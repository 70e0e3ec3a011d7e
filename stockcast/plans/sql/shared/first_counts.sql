-- Each run's first count of an item that has a number.
SELECT shop_id, run_date, item_id, item_name, current_stock
FROM stock_counts
WHERE item_id IS NOT NULL AND current_stock IS NOT NULL
QUALIFY stock_row_id = min(stock_row_id) OVER (PARTITION BY shop_id, run_date, item_id)
