SELECT app_id, clean_title AS title, CASE WHEN isfinite(score_rank) THEN score_rank END AS score_rank,
       positive, negative, userscore, CASE WHEN owners NOT IN ('', 'NA', 'NaN') THEN owners END AS owners,
       average_forever AS average_playtime_forever, average_2weeks AS average_playtime_2weeks,
       median_forever AS median_playtime_forever, median_2weeks AS median_playtime_2weeks,
       (price * 0.01)::DECIMAL(20, 2) AS current_price, (initialprice * 0.01)::DECIMAL(20, 2) AS initial_price,
       discount, ccu, CASE WHEN languages NOT IN ('', 'NA', 'NaN') THEN languages END AS languages, slots.*
FROM surviving_game_rows JOIN usage_stats USING (seq)
WHERE file = 'usage'
