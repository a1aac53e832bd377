-- Author names: lower-case; first ( to last ) and first [ to last ] deleted; newline and
-- punctuation (not the apostrophe) as spaces; white space collapsed; honorifics, stop words,
-- apostrophes and "et al" deleted; trimmed; an emptied name is NULL.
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
)
SELECT isbn, cohort, author FROM cleaned
