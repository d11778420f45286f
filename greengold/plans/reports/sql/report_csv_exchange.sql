SELECT
    row_number() OVER (ORDER BY report.issn_l, report.endpoint_id) AS row_no,
    nullif(report.issn_l, '') AS issn_l,
    nullif(report.endpoint_id, '') AS endpoint_id,
    (SELECT nullif(min(journal_name), '') FROM api_live WHERE journal_issn_l = report.issn_l) AS journal_name,
    num_articles
FROM {{sync_articles_by_journal_repo}} report
