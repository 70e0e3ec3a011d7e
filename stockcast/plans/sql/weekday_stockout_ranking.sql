SELECT *,
       CASE WHEN days_left <= 5 THEN 'ALERT' WHEN days_left <= 10 THEN 'Caution' ELSE 'OK' END
           AS status,
       row_number() OVER (PARTITION BY shop_id ORDER BY days_left, item_id)::INTEGER AS risk_rank
FROM (
    SELECT shop_id, item_id, current_stock, max(sold)::DECIMAL(18, 1) AS forecast_total,
           min(day_no) FILTER (sold >= current_stock) AS days_left
    FROM (
        SELECT *, sum((floor(10 * greatest(weekday_mean, 0) + 0.50000001) / 10)::DECIMAL(18, 1))
                      OVER (PARTITION BY shop_id, item_id ORDER BY day_no) AS sold
        FROM (SELECT *, unnest(range(1, 15))::INTEGER AS day_no FROM weekday_baseline_fit)
        WHERE isodow(DATE '2026-03-27' + day_no) = weekday_no
    )
    JOIN last_counts USING (shop_id, item_id)
    WHERE run_date = DATE '2026-03-28'
    GROUP BY ALL
)
