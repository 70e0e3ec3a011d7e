-- Demand per item and date.
SELECT shop_id, item_id, sale_date, sum(units)::BIGINT AS daily_demand
FROM complete_sales
GROUP BY ALL
