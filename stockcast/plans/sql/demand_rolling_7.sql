SELECT *, if(count(*) OVER week >= 4, avg(daily_demand) OVER week, NULL) AS rolling_mean
FROM item_days
WINDOW week AS (
    PARTITION BY shop_id, item_id ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
)
