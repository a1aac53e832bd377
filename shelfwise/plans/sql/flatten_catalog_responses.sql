-- Catalog replies as typed columns; book fields only for a 200 reply whose
-- body is valid JSON holding a book object.
WITH p AS (
    SELECT * REPLACE (CASE WHEN status = 200 AND json_valid(body) THEN body END AS body),
           coalesce(json_type(CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.book') = 'OBJECT', false) AS ok
    FROM catalog_responses
)
SELECT isbn, status, fetched_at, ok AS parse_ok,
       CASE WHEN ok THEN json_extract_string(body, '$.book.date_published') END AS date_published,
       CASE WHEN ok THEN json_extract_string(body, '$.book.title_long') END AS title_long,
       CASE WHEN ok THEN json_extract_string(body, '$.book.title') END AS title,
       CASE WHEN ok THEN json_extract_string(body, '$.book.publisher') END AS publisher,
       CASE WHEN ok THEN json_extract_string(body, '$.book.authors[0]') END AS first_author,
       CASE WHEN ok AND json_type(body, '$.book.authors') = 'ARRAY'
            THEN json_array_length(body, '$.book.authors')::INTEGER END AS n_authors
FROM p
