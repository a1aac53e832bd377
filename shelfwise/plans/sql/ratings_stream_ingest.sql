-- Re-deliveries dropped (earliest arrival kept, ties: lowest rating_id), then cleaned.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, isbn, rating, cohort, rated_at
                                 ORDER BY loaded_at, rating_id) AS rn
    FROM ratings_raw
)
SELECT r.rating_id, r.user_id, coalesce(f.new_value, r.isbn) AS isbn,
       CASE WHEN regexp_full_match(trim(r.rating), '-?[0-9]+') THEN TRY_CAST(trim(r.rating) AS INTEGER) END AS rating,
       r.cohort, r.rated_at
FROM ranked r LEFT JOIN isbn_fixes f ON r.isbn = f.old_value
WHERE r.rn = 1
