SELECT platform_id, platform_name FROM dim_platform
