-- Integer ratings outside 0..10.
WITH r AS (
    SELECT rating_id,
           CASE WHEN regexp_full_match(trim(rating), '-?[0-9]+') THEN TRY_CAST(trim(rating) AS INTEGER) END AS rating
    FROM ratings_raw
)
SELECT rating_id, rating FROM r WHERE rating < 0 OR rating > 10
