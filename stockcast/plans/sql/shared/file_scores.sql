-- Each sales file's best similarities; -1 where it cannot be checked.
SELECT f.file_id,
       count(s.file_id) > 0 AS is_checked,
       coalesce(max(of_items) FILTER (category = 'profile'), if(is_checked, 0, -1)) AS item_sim,
       coalesce(max(of_columns) FILTER (category <> 'boundary'), if(is_checked, 0, -1))
           AS schema_sim,
       coalesce(max(of_items) FILTER (category = 'boundary'), -2) AS boundary_sim,
       coalesce(max(of_items) FILTER (category <> 'boundary'), -2) AS inside_sim
FROM upload_files f
LEFT JOIN file_similarities s
    ON s.file_id = f.file_id AND s.of_items IS NOT NULL AND s.of_columns IS NOT NULL
WHERE f.file_role = 'sales'
GROUP BY f.file_id
