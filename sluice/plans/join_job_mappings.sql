-- Each job's mapping pairs, ordered by map_id.
SELECT j.job_id, coalesce(m.fields, []) AS fields, CAST(coalesce(len(m.fields), 0) AS INTEGER) AS n_fields
FROM etl_jobs j LEFT JOIN (
    SELECT etl_table_id,
           list({'source_field': source_field, 'destination_field': destination_field} ORDER BY map_id) AS fields
    FROM field_maps GROUP BY etl_table_id) m ON j.job_id = m.etl_table_id
