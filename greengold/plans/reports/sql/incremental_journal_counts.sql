WITH states AS (
    SELECT journal_issn_l, year, oa_status, false AS is_new FROM api_live
    UNION ALL
    SELECT journal_issn_l, year, oa_status, true FROM {{warehouse_ingest}}
)
SELECT
    journal_issn_l AS issn_l,
    year,
    oa_status,
    count(*) FILTER (NOT is_new) AS old_dois,
    count(*) FILTER (is_new) AS new_dois,
    CASE WHEN old_dois = 0 THEN 'insert' WHEN new_dois = 0 THEN 'delete' ELSE 'update' END AS action
FROM states
WHERE journal_issn_l IS NOT NULL
    AND oa_status IS NOT NULL
    AND try_cast(regexp_extract(year, '^\d{1,4}$') AS INTEGER) <= 2024
GROUP BY journal_issn_l, year, oa_status
HAVING old_dois != new_dois
