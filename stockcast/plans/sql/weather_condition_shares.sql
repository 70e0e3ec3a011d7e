SELECT shop_id, condition_text, count(*) AS n_days,
       count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS share,
       row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, condition_text)::INTEGER
           AS frequency_rank
FROM weather_days
WHERE weather_date <= DATE '2026-03-27' AND condition_text IS NOT NULL
GROUP BY shop_id, condition_text
