SELECT shop_id, item_id, as_of_date, sum(daily_demand)::BIGINT AS total_demand,
       count(*) AS n_days, avg(daily_demand) AS avg_daily_demand
FROM (SELECT *, sale_date + unnest(range(1, 15))::INTEGER AS as_of_date FROM item_days)
WHERE isodow(as_of_date) = 6
GROUP BY ALL
