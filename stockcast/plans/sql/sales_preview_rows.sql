SELECT shop_id,
       row_number() OVER (
           PARTITION BY shop_id
           ORDER BY received_at, transaction_id, sale_date, item_id, item_name, quantity
       )::INTEGER AS row_no,
       transaction_id, sale_date, item_id, item_name, quantity
FROM till_rows
QUALIFY row_no <= 8
