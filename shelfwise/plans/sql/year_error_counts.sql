-- Publication years by first matching error class, plus the total.
WITH y AS (
    SELECT CASE WHEN regexp_full_match(trim(year), '[0-9]+') THEN TRY_CAST(trim(year) AS BIGINT) END AS y
    FROM books_raw
), c AS (
    SELECT CASE WHEN y IS NULL THEN 'non_integer' WHEN y = 0 THEN 'zero' WHEN y < 1900 THEN 'early'
                WHEN y > 2024 THEN 'future' ELSE 'valid' END AS class
    FROM y
), classes AS (
    SELECT * FROM (VALUES ('non_integer'), ('zero'), ('early'), ('future'), ('valid')) t(class)
)
SELECT classes.class, count(c.class)::BIGINT AS n FROM classes LEFT JOIN c ON classes.class = c.class
GROUP BY classes.class
UNION ALL
SELECT 'total' AS class, count(*)::BIGINT AS n FROM books_raw
