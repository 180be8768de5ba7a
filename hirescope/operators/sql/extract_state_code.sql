SELECT location_id, location, right(location, 2) AS code
FROM dim_location
WHERE regexp_matches(location, '(?s),[ ]*..$')
