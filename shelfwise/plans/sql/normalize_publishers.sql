-- Publisher names: lower-case; first ( to last ) and first [ to last ] deleted; newline and
-- punctuation (not the apostrophe) as spaces; white space collapsed; stop words and apostrophes
-- deleted; one final s dropped per word; all-digit words, trade words and single letters
-- deleted; trimmed. Inner double spaces left by deletions remain.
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
SELECT isbn, cohort,
       regexp_replace(
           regexp_replace(
               regexp_replace(
                   regexp_replace(regexp_replace(p, '\b(\w+)s\b', '\1', 'g'), '\b(\d+)\b', '', 'g'),
                   '\b(?:for|usa|house|square|le|publishing|publication|book|collection|llc|gmbh|classic|ag|br|com|pres|pr|co|intl|corp|ltd|pub|plc|tb|pty|sud|inc|assn|st|group)\b', '', 'g'),
               '\b[a-zA-Z]\b', '', 'g'),
           '^\s+|\s+$', '', 'g') AS publisher
FROM no_stop_words
