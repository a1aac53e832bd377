-- Mean of the integer history ratings per book (zeros counted).
WITH r AS (
    SELECT coalesce(f.new_value, r.isbn) AS isbn,
           CASE WHEN regexp_full_match(trim(r.rating), '-?[0-9]+') THEN TRY_CAST(trim(r.rating) AS INTEGER) END AS rating
    FROM ratings_raw r LEFT JOIN isbn_fixes f ON r.isbn = f.old_value
    WHERE r.cohort = 'old'
)
SELECT isbn, avg(rating)::DOUBLE AS mean_rating, count(rating)::BIGINT AS n_ratings
FROM r GROUP BY isbn HAVING count(rating) > 0
