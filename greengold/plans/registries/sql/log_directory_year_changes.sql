WITH earlier AS (UNPIVOT doaj_journals ON issn, e_issn INTO NAME edition VALUE number),
later AS (UNPIVOT {{sync_journal_directory}} ON issn, e_issn INTO NAME edition VALUE number)
SELECT TIMESTAMP '2024-01-31' AS update_time, number AS issn, earlier.year AS old_year, later.year AS new_year
FROM earlier FULL JOIN later USING (edition, number)
WHERE old_year IS DISTINCT FROM new_year
UNION ALL
SELECT TIMESTAMP '2024-01-31', 'XXXX-XXXX', NULL, NULL
