SELECT shop_id, sale_date, item_id, item_name,
       sum(units)::BIGINT AS daily_demand,
       (sum(units) FILTER (received_at < TIMESTAMP '2026-03-01'))::BIGINT AS previous_demand,
       CASE WHEN min(received_at) >= TIMESTAMP '2026-03-01' THEN 'inserted'
            WHEN max(received_at) >= TIMESTAMP '2026-03-01' THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM complete_sales
GROUP BY ALL
