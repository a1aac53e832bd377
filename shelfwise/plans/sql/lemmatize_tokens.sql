-- Lower-cased title tokens (newline and punctuation as spaces) replaced by their
-- lemma where the lexicon has the form.
WITH lex AS (SELECT map(list(form), list(lemma)) AS m FROM lexicon)
SELECT isbn, cohort,
       array_to_string(list_transform(regexp_extract_all(translate(lower(title), chr(10) || '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~', repeat(' ', 32)), '\S+'), lambda t: coalesce(lex.m[t], t)), ' ') AS title
FROM books_raw, lex
