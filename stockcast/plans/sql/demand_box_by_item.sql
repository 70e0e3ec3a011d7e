SELECT shop_id, item_name, count(*) AS n_days, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(daily_demand) FILTER (inside) AS whisker_low,
       max(daily_demand) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *,
           quantile_cont(daily_demand::DOUBLE, [0.25, 0.5, 0.75])
               OVER (PARTITION BY shop_id, item_name) AS q,
           daily_demand BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM daily_rows
)
GROUP BY ALL
