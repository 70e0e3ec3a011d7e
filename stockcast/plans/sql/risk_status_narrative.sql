SELECT shop_id, run_date, status, count(*) AS n_items,
       string_agg(coalesce(item_name, item_id), ', ' ORDER BY risk_rank) AS item_names,
       CASE status WHEN 'ALERT' THEN 'Reorder at once.'
                   WHEN 'Caution' THEN 'Reorder within the coming days.' END AS advice
FROM at_risk_report
GROUP BY shop_id, run_date, status
