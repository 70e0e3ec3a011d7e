-- Every sales file against each profile of its shop and each note.
SELECT f.file_id, c.category, c.profile_id, c.doc_text,
       round(list_cosine_similarity(v.item_vector::DOUBLE[], c.embedding::DOUBLE[]), 4) AS of_items,
       round(list_cosine_similarity(v.column_vector::DOUBLE[], c.embedding::DOUBLE[]), 4)
           AS of_columns
FROM upload_files f
JOIN upload_vectors v USING (file_id)
JOIN (
    SELECT shop_id, 'profile' AS category, profile_id, doc_text, embedding FROM item_profiles
    UNION ALL
    SELECT NULL, category, NULL, doc_text, embedding FROM domain_notes
) c ON c.shop_id = f.shop_id OR c.shop_id IS NULL
WHERE f.file_role = 'sales'
