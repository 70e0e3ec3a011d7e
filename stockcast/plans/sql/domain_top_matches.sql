SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY of_items DESC, profile_id)::INTEGER
           AS match_rank,
       profile_id, of_items AS similarity, left(doc_text, 80) AS excerpt
FROM file_similarities
WHERE category = 'profile' AND of_items IS NOT NULL
QUALIFY match_rank <= 3
