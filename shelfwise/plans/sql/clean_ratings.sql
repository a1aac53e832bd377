-- Ratings with fixed ISBNs, typed scores and audit flags; nothing dropped.
WITH fixed AS (
    SELECT r.*, coalesce(f.new_value, r.isbn) AS fixed_isbn,
           coalesce(regexp_full_match(trim(r.rating), '-?[0-9]+'), false) AS is_int
    FROM ratings_raw r LEFT JOIN isbn_fixes f ON r.isbn = f.old_value
), typed AS (
    SELECT *, CASE WHEN is_int THEN TRY_CAST(trim(rating) AS INTEGER) END AS rating_int FROM fixed
)
SELECT rating_id, user_id, fixed_isbn AS isbn, rating_int AS rating,
       coalesce(regexp_full_match(fixed_isbn, '[0-9]{10}|[0-9]{13}|[0-9]{9}X|[0-9]{12}X'), false) AS isbn_ok,
       is_int AS rating_is_integer,
       coalesce(rating_int BETWEEN 0 AND 10, true) AS rating_in_range,
       cohort, rated_at
FROM typed
