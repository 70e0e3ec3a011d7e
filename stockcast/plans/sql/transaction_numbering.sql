SELECT shop_id,
       printf('T%07d', row_number() OVER (
           PARTITION BY shop_id ORDER BY sale_date, item_id, transaction_id, quantity
       )) AS new_id,
       sale_date, item_id, transaction_id, quantity
FROM till_rows
