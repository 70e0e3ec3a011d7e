WITH modeled AS (SELECT shop_id, item_id FROM history_days GROUP BY ALL HAVING count(*) >= 2)
SELECT shop_id, 'daily_demand' AS output_name, count(*) AS n_entries, 1 AS attempt
FROM daily_rows
GROUP BY shop_id
UNION ALL
SELECT shop_id, 'models', count(*), 1 FROM modeled GROUP BY shop_id
UNION ALL
SELECT shop_id, 'forecasts', 14 * count(*), 2 FROM modeled GROUP BY shop_id
UNION ALL
SELECT shop_id, 'summary', count(*), 2
FROM modeled
JOIN last_counts USING (shop_id, item_id)
WHERE run_date = DATE '2026-03-28'
GROUP BY shop_id
