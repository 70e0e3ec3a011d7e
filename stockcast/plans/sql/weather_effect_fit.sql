SELECT shop_id, item_id, n_days,
       round(temp_mean, 9) AS temp_mean, round(precip_mean, 9) AS precip_mean,
       round(temp_effect, 9) AS temp_effect, round(precip_effect, 9) AS precip_effect
FROM weather_slopes
