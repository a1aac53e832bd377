-- Years, titles and publishers of listings filled from the latest reply.
WITH p AS (
    SELECT * REPLACE (CASE WHEN status = 200 AND json_valid(body) THEN body END AS body),
           coalesce(json_type(CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.book') = 'OBJECT', false) AS ok
    FROM catalog_responses
), ranked AS (
    SELECT isbn, status, ok,
           CASE WHEN ok THEN json_extract_string(body, '$.book.date_published') END AS date_published,
           CASE WHEN ok THEN json_extract_string(body, '$.book.title_long') END AS title_long,
           CASE WHEN ok THEN json_extract_string(body, '$.book.title') END AS r_title,
           CASE WHEN ok THEN json_extract_string(body, '$.book.publisher') END AS r_publisher,
           row_number() OVER (PARTITION BY isbn ORDER BY fetched_at DESC, status DESC) AS rn
    FROM p
), latest AS (SELECT * FROM ranked WHERE rn = 1
), b AS (
    SELECT coalesce(f.new_value, b.isbn) AS isbn, b.title, b.author, b.year AS year_text, b.publisher, b.cohort,
           CASE WHEN regexp_full_match(regexp_replace(b.year, '^\s+|\s+$', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(b.year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y
    FROM books_raw b LEFT JOIN isbn_fixes f ON b.isbn = f.old_value
), j AS (
    SELECT b.*, coalesce(l.ok, false) AS usable, l.date_published, l.title_long, l.r_title, l.r_publisher,
           CASE WHEN b.y IS NULL THEN 'non_integer'
                WHEN NOT (b.y = 0 OR b.y > 2024) THEN 'ok'
                WHEN NOT coalesce(l.ok, false) THEN 'lookup_failed'
                WHEN l.date_published IS NULL THEN 'no_date'
                WHEN l.date_published = '' THEN 'empty_date'
                WHEN regexp_full_match(substr(l.date_published, 1, 4), '[0-9]+') THEN 'repaired'
                ELSE 'bad_date' END AS year_status
    FROM b LEFT JOIN latest l ON b.isbn = l.isbn
), e AS (
    SELECT *,
           CASE year_status WHEN 'ok' THEN y WHEN 'repaired' THEN TRY_CAST(substr(date_published, 1, 4) AS INTEGER) END AS year,
           CASE WHEN (title IS NULL OR title = '') AND usable AND title_long <> '' THEN title_long
                WHEN (title IS NULL OR title = '') AND usable AND r_title <> '' THEN r_title
                ELSE nullif(title, '') END AS filled_title,
           CASE WHEN (publisher IS NULL OR publisher = '') AND usable AND r_publisher <> '' THEN r_publisher
                WHEN (publisher IS NULL OR publisher = '') AND usable THEN 'Unknown'
                ELSE nullif(publisher, '') END AS filled_publisher
    FROM j
)
SELECT isbn, filled_title AS title, author, year, year_status, filled_publisher AS publisher, cohort FROM e
