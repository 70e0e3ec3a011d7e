SELECT i.shop_id, i.item_id, i.weekday_no, count(d.sale_date) AS n_days, i.item_mean,
       coalesce(avg(d.daily_demand), i.item_mean) AS weekday_mean,
       weekday_mean / nullif(i.item_mean, 0) AS weekday_index
FROM (
    SELECT shop_id, item_id, avg(daily_demand) AS item_mean,
           unnest(range(1, 8))::INTEGER AS weekday_no
    FROM history_days
    GROUP BY shop_id, item_id
) i
LEFT JOIN history_days d
    ON d.shop_id = i.shop_id AND d.item_id = i.item_id AND isodow(d.sale_date) = i.weekday_no
GROUP BY i.shop_id, i.item_id, i.weekday_no, i.item_mean
