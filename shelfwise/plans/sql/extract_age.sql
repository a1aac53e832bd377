-- Reader ages: drop a final ".0", keep digits, blank values outside 13..100.
WITH a AS (
    SELECT user_id, cohort, age AS age_raw,
           regexp_replace(regexp_replace(age, '\.0$', ''), '[^0-9]', '', 'g') AS digits
    FROM users_raw
), v AS (
    SELECT *, CASE WHEN digits <> '' THEN TRY_CAST(digits AS INTEGER) END AS n FROM a
)
SELECT user_id, cohort, age_raw, CASE WHEN n BETWEEN 13 AND 100 THEN n END AS age FROM v
