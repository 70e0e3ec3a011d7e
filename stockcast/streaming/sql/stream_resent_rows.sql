SELECT shop_id, item_id, sale_date, count(*) AS n_sales, sum(units)::BIGINT AS daily_demand,
       sum(if(transaction_id IS NULL, 0, n_versions - 1))::BIGINT AS n_dropped
FROM (
    SELECT *, count(*) OVER (PARTITION BY shop_id, transaction_id) AS n_versions
    FROM complete_sales
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY shop_id, transaction_id
        ORDER BY received_at DESC, quantity DESC NULLS LAST, sale_date DESC, item_id DESC
    ) = 1
)
GROUP BY ALL
