WITH states AS (
    SELECT journal_issn_l, journal_is_oa, year, false AS is_new FROM {{live_table_at_time}}
    UNION ALL
    SELECT journal_issn_l, journal_is_oa, year, true FROM api_live
),
years AS (SELECT * REPLACE (try_cast(regexp_extract(year, '^\d{1,4}$') AS INTEGER) AS year) FROM states)
SELECT
    TIMESTAMP '2024-01-31' AS update_time,
    journal_issn_l AS issn_l,
    min(year) FILTER (NOT is_new) AS old_oa_year,
    min(year) FILTER (is_new) AS new_oa_year
FROM years
WHERE journal_is_oa AND journal_issn_l IS NOT NULL
GROUP BY journal_issn_l
HAVING old_oa_year IS DISTINCT FROM new_oa_year
UNION ALL
SELECT TIMESTAMP '2024-01-31', 'XXXX-XXXX', NULL, NULL
