-- Reader ages (before imputation) in fixed bins; the last bin includes 100.
WITH a AS (
    SELECT regexp_replace(regexp_replace(CASE WHEN age IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None') THEN NULL ELSE age END,
                                         '\.0$', ''), '[^0-9]', '', 'g') AS digits
    FROM users_raw
), v AS (
    SELECT CASE WHEN digits <> '' THEN TRY_CAST(digits AS INTEGER) END AS n FROM a
), ages AS (
    SELECT n AS age FROM v WHERE n BETWEEN 13 AND 100
), bins AS (
    SELECT * FROM (VALUES (13, 20), (20, 30), (30, 40), (40, 50), (50, 60), (60, 70), (70, 80),
                          (80, 90), (90, 100)) t(lo, hi)
)
SELECT lo, hi, count(age)::BIGINT AS n
FROM bins LEFT JOIN ages ON age >= lo AND (age < hi OR (hi = 100 AND age = 100))
GROUP BY lo, hi
