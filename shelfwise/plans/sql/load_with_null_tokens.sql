-- Reader records with null tokens in text columns turned into NULL.
SELECT user_id,
       CASE WHEN city IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None') THEN NULL ELSE city END AS city,
       CASE WHEN state IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None') THEN NULL ELSE state END AS state,
       CASE WHEN country IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None') THEN NULL ELSE country END AS country,
       CASE WHEN age IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None') THEN NULL ELSE age END AS age,
       CASE WHEN cohort IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None') THEN NULL ELSE cohort END AS cohort,
       loaded_at
FROM users_raw
