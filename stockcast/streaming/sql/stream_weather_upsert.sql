SELECT shop_id, weather_date, reply_id, temp_avg, precipitation, condition_text
FROM usable_replies
QUALIFY row_number() OVER (
    PARTITION BY shop_id, weather_date ORDER BY fetched_at DESC, reply_id DESC
) = 1
