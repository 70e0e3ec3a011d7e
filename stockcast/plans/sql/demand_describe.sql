SELECT count(*) AS n_rows, avg(daily_demand) AS mean_demand,
       stddev_samp(daily_demand) AS std_demand, min(daily_demand) AS min_demand,
       quantile_cont(daily_demand::DOUBLE, 0.25) AS q1,
       quantile_cont(daily_demand::DOUBLE, 0.5) AS median,
       quantile_cont(daily_demand::DOUBLE, 0.75) AS q3,
       max(daily_demand) AS max_demand
FROM daily_rows
