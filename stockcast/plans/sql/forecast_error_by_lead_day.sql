SELECT shop_id, (forecast_date - run_date + 1)::INTEGER AS lead_day, count(*) AS n_forecasts,
       avg(abs(miss_baseline))::DOUBLE AS mae_baseline,
       sqrt(avg(miss_baseline ** 2)) AS rmse_baseline,
       avg(miss_baseline)::DOUBLE AS bias_baseline,
       avg(abs(miss_weather))::DOUBLE AS mae_weather,
       sqrt(avg(miss_weather ** 2)) AS rmse_weather,
       avg(miss_weather)::DOUBLE AS bias_weather
FROM forecast_misses
GROUP BY ALL
