SELECT upload_id,
       count(*) FILTER (f.status = 'accepted') AS n_accepted,
       count(*) FILTER (f.status = 'warning') AS n_warning,
       count(*) FILTER (f.status = 'rejected') AS n_rejected,
       u.status
FROM file_statuses f
JOIN upload_verdicts u USING (upload_id)
GROUP BY ALL
