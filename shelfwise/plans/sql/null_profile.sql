-- Present and missing values per column of the raw feeds (null tokens count as missing).
WITH t AS (
    SELECT 'books_raw' AS tbl, 'isbn' AS col, CAST(isbn AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'books_raw' AS tbl, 'title' AS col, CAST(title AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'books_raw' AS tbl, 'author' AS col, CAST(author AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'books_raw' AS tbl, 'year' AS col, CAST(year AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'books_raw' AS tbl, 'publisher' AS col, CAST(publisher AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'books_raw' AS tbl, 'cohort' AS col, CAST(cohort AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'books_raw' AS tbl, 'loaded_at' AS col, CAST(loaded_at AS VARCHAR) AS v FROM books_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'user_id' AS col, CAST(user_id AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'city' AS col, CAST(city AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'state' AS col, CAST(state AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'country' AS col, CAST(country AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'age' AS col, CAST(age AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'cohort' AS col, CAST(cohort AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'users_raw' AS tbl, 'loaded_at' AS col, CAST(loaded_at AS VARCHAR) AS v FROM users_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'rating_id' AS col, CAST(rating_id AS VARCHAR) AS v FROM ratings_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'user_id' AS col, CAST(user_id AS VARCHAR) AS v FROM ratings_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'isbn' AS col, CAST(isbn AS VARCHAR) AS v FROM ratings_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'rating' AS col, CAST(rating AS VARCHAR) AS v FROM ratings_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'cohort' AS col, CAST(cohort AS VARCHAR) AS v FROM ratings_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'rated_at' AS col, CAST(rated_at AS VARCHAR) AS v FROM ratings_raw
    UNION ALL SELECT 'ratings_raw' AS tbl, 'loaded_at' AS col, CAST(loaded_at AS VARCHAR) AS v FROM ratings_raw
), c AS (
    SELECT tbl, col, count(*) FILTER (WHERE v IS NULL OR v IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None')) AS miss,
           count(*) AS total
    FROM t GROUP BY tbl, col
)
SELECT tbl AS "table", col AS "column", (total - miss)::BIGINT AS n_present, miss::BIGINT AS n_missing,
       (sum(miss) OVER (PARTITION BY tbl))::BIGINT AS total_missing
FROM c
