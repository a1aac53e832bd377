-- Listings and ratings whose ISBN is missing or not a well-formed ISBN-10/13.
SELECT 'books_raw' AS source, isbn, length(isbn)::INTEGER AS n_chars FROM books_raw
WHERE isbn IS NULL OR NOT regexp_full_match(isbn, '[0-9]{10}|[0-9]{13}|[0-9]{9}X|[0-9]{12}X')
UNION ALL
SELECT 'ratings_raw' AS source, isbn, length(isbn)::INTEGER AS n_chars FROM ratings_raw
WHERE isbn IS NULL OR NOT regexp_full_match(isbn, '[0-9]{10}|[0-9]{13}|[0-9]{9}X|[0-9]{12}X')
