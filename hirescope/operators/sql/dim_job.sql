SELECT job_id, job_title FROM dim_job
