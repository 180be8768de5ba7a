SELECT skill_id, skill_name FROM dim_skill
