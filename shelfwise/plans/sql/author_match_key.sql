-- Cleaned author names reduced to the first token's initial and the last token, tokens
-- sorted stably by their first character; one token is kept as it is.
WITH stops AS (SELECT list(word) AS words FROM stop_words),
spaced AS (
    SELECT isbn, cohort,
           regexp_replace(translate(regexp_replace(regexp_replace(lower(author), '\(.*\)', '', 'g'), '\[.*\]', '', 'g'),
                                    chr(10) || '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~', repeat(' ', 32)),
                          '\s+', ' ', 'g') AS a
    FROM books_raw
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
), toks AS (
    SELECT isbn, cohort, regexp_extract_all(author, '\S+') AS t FROM cleaned
), keyed AS (
    SELECT isbn, cohort, t,
           list_sort(list_transform(t, lambda x, i: {'c': substr(x, 1, 1), 'i': i, 't': x})) AS s
    FROM toks
)
SELECT isbn, cohort,
       CASE WHEN len(t) = 0 THEN NULL WHEN len(t) = 1 THEN t[1]
            ELSE s[1].c || ' ' || s[len(s)].t END AS author
FROM keyed
