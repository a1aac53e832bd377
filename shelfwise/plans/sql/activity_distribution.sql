-- Readers per rating count and cohort, plus a (0, 0) row per cohort.
WITH per_user AS (
    SELECT cohort, user_id, count(*) AS n FROM ratings_raw GROUP BY cohort, user_id
)
SELECT cohort, n::BIGINT AS n_ratings, count(*)::BIGINT AS n_users FROM per_user GROUP BY cohort, n
UNION ALL
SELECT DISTINCT cohort, 0::BIGINT AS n_ratings, 0::BIGINT AS n_users FROM ratings_raw
