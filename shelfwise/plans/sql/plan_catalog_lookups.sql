-- Books that lack a year, title or publisher and have no answer from the catalog, most-rated first.
WITH latest AS (
    SELECT isbn, status,
           coalesce(json_type(CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.book') = 'OBJECT', false) AS ok
    FROM catalog_responses
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY fetched_at DESC, status DESC) = 1
), listed AS (
    SELECT coalesce(f.new_value, b.isbn) AS isbn, title, publisher,
           regexp_replace(year, '^\s+|\s+$', '', 'g') AS year
    FROM books_raw b LEFT JOIN isbn_fixes f ON b.isbn = f.old_value
), needed AS (
    SELECT isbn,
           bool_or(coalesce(regexp_full_match(year, '[0-9]+') AND (TRY_CAST(year AS DOUBLE) = 0 OR TRY_CAST(year AS DOUBLE) > 2024), false)
                   AND isbn NOT IN (SELECT isbn FROM year_patches)) AS needs_year,
           bool_or(coalesce(title, '') = '') AS needs_title,
           bool_or(coalesce(publisher, '') = '') AS needs_publisher
    FROM listed GROUP BY isbn
), rated AS (
    SELECT coalesce(f.new_value, r.isbn) AS isbn, count(*) AS n
    FROM ratings_raw r LEFT JOIN isbn_fixes f ON r.isbn = f.old_value GROUP BY 1
)
SELECT n.isbn, CASE WHEN l.isbn IS NULL THEN 'never_asked' ELSE 'failed' END AS reason,
       needs_year, needs_title, needs_publisher, coalesce(r.n, 0)::BIGINT AS n_ratings,
       row_number() OVER (ORDER BY coalesce(r.n, 0) DESC, n.isbn)::INTEGER AS rank
FROM needed n LEFT JOIN latest l ON n.isbn = l.isbn LEFT JOIN rated r ON n.isbn = r.isbn
WHERE (needs_year OR needs_title OR needs_publisher) AND (l.isbn IS NULL OR (NOT l.ok AND l.status <> 404))
