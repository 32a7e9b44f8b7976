WITH indie_games AS (
    SELECT developer_name, revenue_reviews::DECIMAL(30, 2) AS revenue, total_ratings::DECIMAL(30, 2) AS ratings
    FROM studio_bridge JOIN studio_dimension USING (developer_name) JOIN game_master USING (app_id)
    WHERE developer_type = 'indie'
), totals AS (
    SELECT measure, developer_name, sum(amount)::DECIMAL(30, 2) AS total, count(*) AS game_count
    FROM indie_games UNPIVOT (amount FOR measure IN (revenue, ratings))
    GROUP BY ALL
)
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY total DESC, developer_name)::INT AS place,
       developer_name, total, game_count
FROM totals
QUALIFY place <= 5
