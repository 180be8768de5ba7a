SELECT posting_id, skill_required FROM raw_x
