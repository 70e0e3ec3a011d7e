SELECT shop_id, item_id, sale_date,
       round(t, 9) AS scaled_time,
       [round(greatest(0, t - 0.032 * j), 9) FOR j IN range(1, 26)] AS hinges,
       flatten([
           [round(sin(k * turns / 365.25), 9), round(cos(k * turns / 365.25), 9)]
           FOR k IN range(1, 11)
       ]) AS yearly_terms,
       flatten([
           [round(sin(k * turns / 7), 9), round(cos(k * turns / 7), 9)] FOR k IN range(1, 4)
       ]) AS weekly_terms,
       round(temp_z, 9) AS temp_z,
       round(precip_z, 9) AS precip_z
FROM (
    SELECT *, 2 * pi() * (sale_date - DATE '1970-01-01') AS turns,
           (sale_date - min(sale_date) OVER item)
               / (max(sale_date) OVER item - min(sale_date) OVER item) AS t,
           if(count(DISTINCT temp_avg) OVER item > 1,
              (temp_avg - avg(temp_avg) OVER item) / stddev_samp(temp_avg) OVER item,
              0 * temp_avg) AS temp_z,
           if(count(DISTINCT precipitation) OVER item > 1,
              (precipitation - avg(precipitation) OVER item) / stddev_samp(precipitation) OVER item,
              0 * precipitation) AS precip_z
    FROM history_days
    WINDOW item AS (PARTITION BY shop_id, item_id)
    QUALIFY count(*) OVER item >= 2
)
