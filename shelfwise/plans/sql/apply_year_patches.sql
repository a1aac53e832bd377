-- Years read as integers, overwritten by hand patches keyed by fixed ISBN.
WITH b AS (
    SELECT coalesce(f.new_value, b.isbn) AS isbn,
           CASE WHEN regexp_full_match(trim(b.year), '[0-9]+') THEN TRY_CAST(trim(b.year) AS INTEGER) END AS year,
           b.cohort
    FROM books_raw b LEFT JOIN isbn_fixes f ON b.isbn = f.old_value
)
SELECT b.isbn, CASE WHEN p.isbn IS NOT NULL THEN p.year ELSE b.year END AS year,
       p.isbn IS NOT NULL AS patched, b.cohort
FROM b LEFT JOIN year_patches p ON b.isbn = p.isbn
