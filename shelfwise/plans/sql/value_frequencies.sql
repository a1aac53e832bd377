-- Frequency of each raw country text of the readers, missing included.
SELECT country AS value, count(*)::BIGINT AS n FROM users_raw GROUP BY country
