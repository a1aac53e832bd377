-- Rating rows per reader and cohort.
SELECT cohort, user_id, count(*)::BIGINT AS n_ratings
FROM ratings_raw
GROUP BY cohort, user_id
