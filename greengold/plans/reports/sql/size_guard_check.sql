WITH sizes(job, num_rows, min_rows) AS (
    SELECT 'sync_dois_by_journal_year_status', count(*), 999999::BIGINT FROM {{sync_dois_by_journal_year_status}}
    UNION ALL
    SELECT 'sync_articles_by_journal_repo', count(*), 999999 FROM {{sync_articles_by_journal_repo}}
    UNION ALL
    SELECT 'sync_journal_requests_by_month', count(*), 499999 FROM {{sync_journal_requests_by_month}}
    UNION ALL
    SELECT 'replace_oa_journal_years', count(*), 99999 FROM {{replace_oa_journal_years}}
    UNION ALL
    SELECT 'replace_doaj_journal_years', count(*), 49999 FROM {{replace_doaj_journal_years}}
    UNION ALL
    SELECT 'load_pmc_lookup', count(*), 4999999 FROM {{load_pmc_lookup}}
    UNION ALL
    SELECT 'load_pmc_published_versions', count(*), 4500000 FROM {{load_pmc_published_versions}}
)
SELECT *, num_rows >= min_rows AS passed FROM sizes
