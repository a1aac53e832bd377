-- Ratings with known bad ISBN spellings replaced, and whether a fix applied.
SELECT r.rating_id, r.user_id, coalesce(f.new_value, r.isbn) AS isbn, r.rating, r.cohort,
       r.rated_at, r.loaded_at, f.new_value IS NOT NULL AS was_fixed
FROM ratings_raw r LEFT JOIN isbn_fixes f ON r.isbn = f.old_value
