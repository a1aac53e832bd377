-- Lower-cased titles, newline and punctuation (not the apostrophe) as spaces,
-- stop words dropped with order and repeats kept.
WITH stops AS (SELECT list(word) AS words FROM stop_words)
SELECT isbn, cohort,
       array_to_string(list_filter(regexp_extract_all(translate(lower(title), chr(10) || '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~', repeat(' ', 32)), '\S+'), lambda t: NOT list_contains(stops.words, t)), ' ') AS title
FROM books_raw, stops
