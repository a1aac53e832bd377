-- Publisher tokens per cohort: every occurrence counted, the smallest (isbn, position)
-- holding the token, and a rank by count (ties: that first appearance).
WITH stops AS (SELECT list(word) AS words FROM stop_words),
spaced AS (
    SELECT isbn, cohort,
           regexp_replace(translate(regexp_replace(regexp_replace(lower(publisher), '\(.*\)', '', 'g'), '\[.*\]', '', 'g'),
                                    chr(10) || '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~', repeat(' ', 32)),
                          '\s+', ' ', 'g') AS p
    FROM books_raw
), no_stop_words AS (
    SELECT isbn, cohort,
           replace(array_to_string(list_filter(regexp_extract_all(p, '\S+'), lambda t: NOT list_contains(stops.words, t)), ' '),
                   '''', '') AS p
    FROM spaced, stops
)
, normalized AS (
SELECT isbn, cohort,
       regexp_replace(
           regexp_replace(
               regexp_replace(
                   regexp_replace(regexp_replace(p, '\b(\w+)s\b', '\1', 'g'), '\b(\d+)\b', '', 'g'),
                   '\b(?:for|usa|house|square|le|publishing|publication|book|collection|llc|gmbh|classic|ag|br|com|pres|pr|co|intl|corp|ltd|pub|plc|tb|pty|sud|inc|assn|st|group)\b', '', 'g'),
               '\b[a-zA-Z]\b', '', 'g'),
           '^\s+|\s+$', '', 'g') AS publisher
FROM no_stop_words
), tokens AS (
    SELECT cohort, isbn, unnest(range(len(regexp_extract_all(publisher, '\S+')))) AS pos,
           unnest(regexp_extract_all(publisher, '\S+')) AS token
    FROM normalized
), stats AS (
    SELECT cohort, token, count(*) AS n, min({'k': isbn, 'p': pos}) AS first
    FROM tokens GROUP BY cohort, token
)
SELECT cohort, token, n::BIGINT AS n, first.k AS first_isbn, first.p::INTEGER AS first_pos,
       (row_number() OVER (PARTITION BY cohort ORDER BY n DESC, first.k, first.p, token))::INTEGER AS rank
FROM stats
