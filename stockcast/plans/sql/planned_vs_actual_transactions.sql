SELECT shop_id, item_id, count(*) AS n_days, sum(expected) AS expected_txn,
       sum(actual)::BIGINT AS actual_txn, avg(abs(expected - actual)) AS mean_abs_gap
FROM (
    SELECT t.shop_id, t.item_id, sale_date, count(*) AS actual,
           greatest(1, base_txn * if(isodow(sale_date) >= 6, 1.3, 1)
                           * (1 - weather_sensitivity * (temp_avg - 5) / 10)) AS expected
    FROM till_rows t
    JOIN item_profiles USING (shop_id, item_id)
    JOIN weather_days w ON w.shop_id = t.shop_id AND w.weather_date = t.sale_date
    WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2026-03-27'
      AND temp_avg IS NOT NULL AND base_txn IS NOT NULL AND weather_sensitivity IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
