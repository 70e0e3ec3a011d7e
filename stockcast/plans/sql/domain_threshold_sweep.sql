SELECT warn_threshold, accept_threshold,
       count(file_id) FILTER (status = 'accepted') AS n_accepted,
       count(file_id) FILTER (status = 'warning') AS n_warning,
       count(file_id) FILTER (status = 'rejected') AS n_rejected,
       count(file_id) FILTER (hit) AS n_boundary_hits
FROM (
    SELECT *, boundary_sim >= warn_threshold AND boundary_sim > inside_sim AS hit,
           CASE WHEN NOT is_checked THEN 'warning'
                WHEN hit OR least(item_sim, schema_sim) < warn_threshold THEN 'rejected'
                WHEN least(item_sim, schema_sim) < accept_threshold THEN 'warning'
                ELSE 'accepted' END AS status
    FROM (
        SELECT *, unnest([0.55, 0.60, 0.65, 0.70])::DECIMAL(3, 2) AS accept_threshold
        FROM (SELECT unnest([0.30, 0.35, 0.40, 0.45])::DECIMAL(3, 2) AS warn_threshold)
    )
    LEFT JOIN file_scores ON true
)
GROUP BY ALL
