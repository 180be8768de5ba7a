SELECT posting_id, via, platform FROM raw_x
