SELECT shop_id, column_name, n_rows - n_values AS n_nulls, n_rows
FROM (
    SELECT shop_id, count(*) AS n_rows,
           unnest([
               'temp_avg', 'temp_min', 'temp_max', 'precipitation', 'condition_text', 'source_name'
           ]) AS column_name,
           unnest([
               count(temp_avg), count(temp_min), count(temp_max),
               count(precipitation), count(condition_text), count(source_name)
           ]) AS n_values
    FROM modeling_table_build
    GROUP BY shop_id
)
WHERE n_values < n_rows
