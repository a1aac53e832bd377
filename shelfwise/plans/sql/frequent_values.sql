-- Values that at least 1% of a table's rows hold, per column, missing included.
WITH cells AS (
    SELECT 'books_raw' AS "table", name AS "column", value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
          SELECT * REPLACE (strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') AS loaded_at) FROM books_raw))
         UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users_raw', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
          SELECT * REPLACE (strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') AS loaded_at) FROM users_raw))
         UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings_raw', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
          SELECT * REPLACE (strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') AS loaded_at,
                            strftime(rated_at, '%Y-%m-%d %H:%M:%S.%f') AS rated_at) FROM ratings_raw))
         UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), counted AS (
    SELECT "table", "column", value, count(*) AS n FROM cells GROUP BY "table", "column", value
), totals AS (
    SELECT "table", "column", count(*) AS total FROM cells GROUP BY "table", "column"
)
SELECT "table", "column", value, n, n / total AS share
FROM counted JOIN totals USING ("table", "column")
WHERE n * 100 >= total
