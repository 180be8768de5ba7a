SELECT posting_id, skill_id FROM bridge
