-- Per cohort and listed book: rating rows, integer ratings and their mean.
WITH r AS (
    SELECT r.cohort, coalesce(f.new_value, r.isbn) AS isbn,
           CASE WHEN regexp_full_match(trim(r.rating), '-?[0-9]+') THEN TRY_CAST(trim(r.rating) AS INTEGER) END AS rating
    FROM ratings_raw r LEFT JOIN isbn_fixes f ON r.isbn = f.old_value
), b AS (
    SELECT DISTINCT b.cohort, coalesce(f.new_value, b.isbn) AS isbn
    FROM books_raw b LEFT JOIN isbn_fixes f ON b.isbn = f.old_value
)
SELECT r.cohort, r.isbn, count(*)::BIGINT AS n_ratings, count(r.rating)::BIGINT AS n_scored,
       avg(r.rating)::DOUBLE AS mean_rating
FROM r SEMI JOIN b ON r.cohort = b.cohort AND r.isbn = b.isbn
GROUP BY r.cohort, r.isbn
