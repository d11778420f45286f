SELECT
    issn_l,
    year,
    sum(counts.num_dois)::BIGINT AS num_dois,
    coalesce(sum(counts.num_dois) FILTER (oa_status != 'closed'), 0)::BIGINT AS num_oa,
    num_oa / sum(counts.num_dois) AS oa_rate
FROM {{sync_dois_by_journal_year_status}} counts
GROUP BY issn_l, year
