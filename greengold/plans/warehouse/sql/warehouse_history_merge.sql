WITH batch AS {{daily_batch}}
SELECT doi, updated, doi_url, oa_status, first_url, json_data FROM batch
UNION ALL
SELECT doi, updated, record.doi_url, record.oa_status, record.first_oa_location.url, record.json_data
FROM api_history ANTI JOIN batch USING (doi, updated)
