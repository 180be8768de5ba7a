SELECT location_id, location, state FROM dim_location
