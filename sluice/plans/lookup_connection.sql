-- Each job with its profile's host and URL prefix, no credentials.
SELECT j.job_id, j.profile_id, p.db_host, p.jdbc_url
FROM etl_jobs j LEFT JOIN conn_profiles p ON j.profile_id = p.profile_id
