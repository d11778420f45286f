WITH batch AS {{daily_batch}}
SELECT
    doi, doi_url, updated, is_oa, oa_status, title, year, journal_issn_l, published_date,
    best_url, num_locations, num_authors, json_data
FROM batch
UNION ALL
SELECT
    doi, doi_url, updated, is_oa, oa_status, title, year, journal_issn_l, published_date,
    best_oa_location.url, coalesce(len(oa_locations), 0)::INTEGER, coalesce(len(z_authors), 0)::INTEGER, json_data
FROM api_live ANTI JOIN batch USING (doi)
