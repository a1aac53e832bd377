-- One-word cleaned author names replaced by the latest catalog reply's first author,
-- cleaned the catalog way, when that name has two or more words.
WITH stops AS (SELECT list(word) AS words FROM stop_words),
fixed AS (
    SELECT coalesce(f.new_value, b.isbn) AS isbn, b.cohort, b.author
    FROM books_raw b LEFT JOIN isbn_fixes f ON b.isbn = f.old_value
),
spaced AS (
    SELECT isbn, cohort,
           regexp_replace(translate(regexp_replace(regexp_replace(lower(author), '\(.*\)', '', 'g'), '\[.*\]', '', 'g'),
                                    chr(10) || '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~', repeat(' ', 32)),
                          '\s+', ' ', 'g') AS a
    FROM fixed
), no_honorifics AS (
    SELECT isbn, cohort,
           regexp_replace(a, '\b(?:dr|mr|mrs|ms|jr|md|de|phd)\b', '', 'g') AS a
    FROM spaced
), no_stop_words AS (
    SELECT isbn, cohort,
           replace(array_to_string(list_filter(regexp_extract_all(a, '\S+'), lambda t: NOT list_contains(stops.words, t)), ' '),
                   '''', '') AS a
    FROM no_honorifics, stops
), cleaned AS (
    SELECT isbn, cohort,
           nullif(regexp_replace(regexp_replace(a, '\bet al\b', '', 'g'), '^\s+|\s+$', '', 'g'), '') AS author
    FROM no_stop_words
), replies AS (
    SELECT isbn, CASE WHEN status = 200 AND json_valid(body) THEN body END AS body, status, fetched_at
    FROM catalog_responses
), latest AS (
    SELECT isbn,
           CASE WHEN coalesce(json_type(body, '$.book') = 'OBJECT', false)
                THEN json_extract_string(body, '$.book.authors[0]') END AS first_author,
           row_number() OVER (PARTITION BY isbn ORDER BY fetched_at DESC, status DESC) AS rn
    FROM replies
), catalog_names AS (
    SELECT isbn,
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(
                           replace(translate(regexp_replace(lower(first_author), '\(.*\)', '', 'g'),
                                             ':;,''&\"/!)(-', ''), '.', ' '),
                           '\bet al\b', '', 'g'),
                       '\b(?:dr|mr|mrs|ms|jr|md|de|phd)\b', '', 'g'),
                   '\s+', ' ', 'g'),
               '^\s+|\s+$', '', 'g') AS name
    FROM latest WHERE rn = 1
)
SELECT c.isbn, c.cohort,
       CASE WHEN len(regexp_extract_all(c.author, '\S+')) = 1
             AND len(regexp_extract_all(n.name, '\S+')) >= 2 THEN n.name
            ELSE c.author END AS author
FROM cleaned c LEFT JOIN catalog_names n ON c.isbn = n.isbn
