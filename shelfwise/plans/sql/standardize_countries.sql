-- Country text mapped through the alias table: equal plain alias first, else
-- the matching regular expression of lowest priority (ties: alias text).
WITH u AS (
    SELECT row_number() OVER () AS rid, user_id, cohort, country AS country_raw,
           regexp_replace(lower(regexp_replace(country, '^\s+|\s+$', '', 'g')), '[^a-zA-Z\s]', '', 'g') AS norm
    FROM users_raw
), m AS (
    SELECT u.rid, a.country,
           row_number() OVER (PARTITION BY u.rid ORDER BY a.is_regex, a.priority, a.alias) AS rn
    FROM u JOIN country_aliases a
      ON (NOT a.is_regex AND a.alias = u.norm) OR (a.is_regex AND regexp_matches(u.norm, a.alias))
)
SELECT u.user_id, u.cohort, u.country_raw, m.country
FROM u LEFT JOIN m ON u.rid = m.rid AND m.rn = 1
