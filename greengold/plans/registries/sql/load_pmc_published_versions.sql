WITH listed AS (
    SELECT unnest(try_cast(body AS JSON) -> '$.esearchresult.idlist[*]') AS id
    FROM saved_downloads
    WHERE feed = 'pmc_search'
)
SELECT 'pmc' || (id ->> '$') AS pmcid FROM listed WHERE json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
