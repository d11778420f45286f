WITH journals AS (
    SELECT lower(doi) AS article, min(journal_issn_l) AS issn_l, bool_or(is_oa) AS is_oa FROM api_live GROUP BY ALL
)
SELECT * FROM {{parse_requests}} JOIN journals ON article = lower(doi) WHERE issn_l IS NOT NULL
