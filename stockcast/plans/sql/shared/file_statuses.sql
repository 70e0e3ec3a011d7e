-- Each uploaded file's own status, from the gate, the domain check and its name.
SELECT file_id, upload_id,
       CASE WHEN g.status = 'rejected' OR d.status = 'rejected' THEN 'rejected'
            WHEN name_warning OR d.status = 'warning' THEN 'warning'
            ELSE 'accepted' END AS status,
       n_rows, item_sim AS similarity
FROM upload_schema_gate g
LEFT JOIN domain_decision d USING (file_id)
