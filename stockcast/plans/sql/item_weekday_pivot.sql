SELECT shop_id, item_name,
       avg(daily_demand) FILTER (isodow(sale_date) = 1) AS monday,
       avg(daily_demand) FILTER (isodow(sale_date) = 2) AS tuesday,
       avg(daily_demand) FILTER (isodow(sale_date) = 3) AS wednesday,
       avg(daily_demand) FILTER (isodow(sale_date) = 4) AS thursday,
       avg(daily_demand) FILTER (isodow(sale_date) = 5) AS friday,
       avg(daily_demand) FILTER (isodow(sale_date) = 6) AS saturday,
       avg(daily_demand) FILTER (isodow(sale_date) = 7) AS sunday
FROM daily_rows
GROUP BY ALL
