SELECT
    lower(fields[list_position(header, 'DOI')]) AS doi,
    lower(fields[list_position(header, 'PMCID')]) AS pmcid,
    fields[list_position(header, 'Release Date')] AS release_date
FROM {{saved_csv_records}}
WHERE feed = 'pmc_ids'
