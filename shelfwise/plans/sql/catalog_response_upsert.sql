-- The latest reply per ISBN (ties: higher status) with the number of distinct
-- replies seen (a reply delivered twice is one reply).
WITH p AS (
    SELECT * REPLACE (CASE WHEN status = 200 AND json_valid(body) THEN body END AS body),
           coalesce(json_type(CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.book') = 'OBJECT', false) AS ok
    FROM catalog_responses
), flat AS (
    SELECT isbn, status, fetched_at, ok AS parse_ok,
           CASE WHEN ok THEN json_extract_string(body, '$.book.date_published') END AS date_published,
           CASE WHEN ok THEN json_extract_string(body, '$.book.title_long') END AS title_long,
           CASE WHEN ok THEN json_extract_string(body, '$.book.title') END AS title,
           CASE WHEN ok THEN json_extract_string(body, '$.book.publisher') END AS publisher,
           CASE WHEN ok THEN json_extract_string(body, '$.book.authors[0]') END AS first_author,
           row_number() OVER (PARTITION BY isbn ORDER BY fetched_at DESC, status DESC) AS rn
    FROM p
), seen AS (
    SELECT isbn, count(*) AS n_replies
    FROM (SELECT DISTINCT isbn, status, fetched_at, body FROM catalog_responses) d
    GROUP BY isbn
)
SELECT flat.isbn, status, fetched_at, parse_ok, date_published, title_long, title, publisher, first_author,
       n_replies::BIGINT AS n_replies
FROM flat JOIN seen ON flat.isbn = seen.isbn
WHERE rn = 1
