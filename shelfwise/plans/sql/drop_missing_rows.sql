-- Reader rows whose city, state and country are all present and non-empty.
SELECT * FROM users_raw
WHERE city IS NOT NULL AND city <> '' AND state IS NOT NULL AND state <> ''
  AND country IS NOT NULL AND country <> ''
