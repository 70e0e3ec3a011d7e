-- The weather replies that hold a reading.
SELECT reply_id, shop_id, weather_date, fetched_at,
       round((body ->> '$.data[0].temp')::DECIMAL(30, 18), 1)::DOUBLE AS temp_avg,
       round(24 * coalesce((body ->> '$.data[0].rain."1h"')::DECIMAL(30, 18), 0), 1)::DOUBLE
           AS precipitation,
       coalesce(body ->> '$.data[0].weather[0].description', '') AS condition_text
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM weather_replies)
WHERE http_status = 200
  AND json_type(body) = 'OBJECT'
  AND (body ->> '$.data') IS DISTINCT FROM '[]'
  AND (body ->> '$.data[0].weather') IS DISTINCT FROM '[]'
