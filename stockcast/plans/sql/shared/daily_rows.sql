-- Demand per shop, date, item code and exact item name.
SELECT shop_id, sale_date, item_id, item_name, sum(units)::BIGINT AS daily_demand
FROM complete_sales
GROUP BY ALL
