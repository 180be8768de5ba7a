SELECT location_id, location,
    CASE WHEN regexp_matches(location, '(?s),[ ]*..$') THEN right(location, 2) END AS code,
    state
FROM dim_location
