SELECT shop_id, item_id, current_stock,
       count(neighbour)::INTEGER AS n_neighbours,
       first(neighbour ORDER BY place) AS nearest_item_id,
       avg(rate) AS est_daily_demand,
       CASE WHEN avg(rate) > 0 THEN current_stock / avg(rate) END AS est_days_supply
FROM (
    SELECT s.shop_id, s.item_id, s.current_stock, seller.item_id AS neighbour, seller.rate,
           round(list_cosine_similarity(p.embedding::DOUBLE[], seller.embedding::DOUBLE[]), 4)
               AS similarity,
           row_number() OVER (
               PARTITION BY s.shop_id, s.item_id ORDER BY similarity DESC, seller.profile_id
           ) AS place
    FROM last_counts s
    JOIN item_profiles p USING (shop_id, item_id)
    ANTI JOIN item_days d ON d.shop_id = s.shop_id AND d.item_id = s.item_id
    LEFT JOIN (
        SELECT shop_id, item_id, profile_id, embedding, avg(daily_demand) AS rate
        FROM item_days
        JOIN item_profiles USING (shop_id, item_id)
        WHERE sale_date BETWEEN DATE '2026-03-14' AND DATE '2026-03-27'
        GROUP BY ALL
    ) seller ON seller.shop_id = s.shop_id
    WHERE s.run_date = DATE '2026-03-28'
)
WHERE place <= 3
GROUP BY shop_id, item_id, current_stock
