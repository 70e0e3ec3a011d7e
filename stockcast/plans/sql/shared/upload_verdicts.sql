-- Each upload's verdict, without the wording of its message.
SELECT upload_id, shop_id,
       CASE WHEN coalesce(bad_schema, bad_domain) IS NOT NULL THEN 'rejected'
            WHEN n_doubts > 0 THEN 'warning'
            ELSE 'accepted' END AS status,
       CASE WHEN bad_schema IS NOT NULL THEN 'schema'
            WHEN bad_domain IS NOT NULL THEN 'domain' END AS stage,
       coalesce(bad_schema, bad_domain) AS rejected_file_id,
       if(bad_schema IS NULL, n_doubts, 0)::INTEGER AS n_warnings,
       if(bad_schema IS NULL, n_lines, 0)::BIGINT AS n_rows
FROM (
    SELECT f.upload_id, shop_id,
           first(file_id ORDER BY file_role, file_id) FILTER (g.status = 'rejected') AS bad_schema,
           min(file_id) FILTER (d.status = 'rejected') AS bad_domain,
           count(*) FILTER (d.status = 'warning') + count(*) FILTER (name_warning) AS n_doubts,
           sum(n_rows) AS n_lines
    FROM upload_files f
    JOIN upload_schema_gate g USING (file_id)
    LEFT JOIN domain_decision d USING (file_id)
    GROUP BY ALL
)
