SELECT journal_issn_l AS issn_l, year, oa_status, count(*) AS num_dois
FROM api_live
WHERE journal_issn_l IS NOT NULL
    AND oa_status IS NOT NULL
    AND try_cast(regexp_extract(year, '^\d{1,4}$') AS INTEGER) <= 2024
GROUP BY ALL
