SELECT file_id, item_sim, schema_sim,
       boundary_sim >= 0.40 AND boundary_sim > inside_sim AS boundary_hit,
       CASE WHEN NOT is_checked THEN 'warning'
            WHEN boundary_hit OR least(item_sim, schema_sim) < 0.40 THEN 'rejected'
            WHEN least(item_sim, schema_sim) < 0.60 THEN 'warning'
            ELSE 'accepted' END AS status
FROM file_scores
