-- The till rows that say what was sold and when.
SELECT *, coalesce(quantity, 0) AS units
FROM till_rows
WHERE sale_date IS NOT NULL AND item_id IS NOT NULL AND item_name IS NOT NULL
