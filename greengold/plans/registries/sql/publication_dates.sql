SELECT pmcid, record_timestamp AS published_date
FROM page_new JOIN {{load_pmc_lookup}} ON pmh_id = 'oai:archive.example:' || replace(pmcid, 'pmc', '')
WHERE release_date = 'live' AND endpoint_id = 'ep-archive' AND published_date IS NOT NULL
