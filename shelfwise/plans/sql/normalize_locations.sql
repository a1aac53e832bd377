-- City, state and country trimmed, lower-cased, only ASCII letters and white space kept.
SELECT user_id, cohort,
       regexp_replace(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '[^a-zA-Z\s]', '', 'g') AS city,
       regexp_replace(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), '[^a-zA-Z\s]', '', 'g') AS state,
       regexp_replace(lower(regexp_replace(country, '^\s+|\s+$', '', 'g')), '[^a-zA-Z\s]', '', 'g') AS country
FROM users_raw
