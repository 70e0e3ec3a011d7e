WITH this_year AS (SELECT * FROM till_rows WHERE regexp_matches(source_file, '^sales_')
                                             AND regexp_matches(source_file, '_2026\.csv$'))
SELECT m.shop_id, month_no, monthname(make_date(2026, month_no, 1)) AS month_name,
       CASE WHEN count(sale_date) > 0 THEN count(transaction_id) END AS n_transactions
FROM (SELECT DISTINCT shop_id, unnest([1, 2, 3]) AS month_no FROM this_year) m
LEFT JOIN this_year t ON t.shop_id = m.shop_id AND month(t.sale_date) = m.month_no
GROUP BY ALL
