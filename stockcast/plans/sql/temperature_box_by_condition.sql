SELECT shop_id, condition_text, count(*) AS n_days,
       q[1] / 10 AS q1, q[2] / 10 AS median, q[3] / 10 AS q3,
       min(temp_avg) FILTER (inside) AS whisker_low,
       max(temp_avg) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, round(temp_avg * 10) AS tenths,
           quantile_cont(tenths, [0.25, 0.5, 0.75])
               OVER (PARTITION BY shop_id, condition_text) AS q,
           tenths BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM weather_days
    WHERE weather_date <= DATE '2026-03-27' AND temp_avg IS NOT NULL AND condition_text IS NOT NULL
)
GROUP BY ALL
