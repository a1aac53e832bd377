-- Rating texts that are not an optional minus sign and digits after trimming.
SELECT rating_id, rating AS value FROM ratings_raw
WHERE rating IS NULL OR NOT regexp_full_match(trim(rating), '-?[0-9]+')
