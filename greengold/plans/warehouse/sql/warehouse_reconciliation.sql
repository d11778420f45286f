WITH expected AS (
    SELECT id, CASE WHEN updated > TIMESTAMP '1043-01-01' THEN updated END AS source_updated
    FROM pub
    WHERE response_jsonb IS NOT NULL
),
held AS (SELECT doi, max(updated) AS live_updated, count(*) AS copies FROM api_live WHERE doi IS NOT NULL GROUP BY doi)
SELECT
    coalesce(id, held.doi) AS doi,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN id IS NULL THEN 'orphan'
        WHEN copies > 1 THEN 'duplicate'
        WHEN coalesce(live_updated, '-infinity') < source_updated THEN 'stale'
    END AS problem,
    source_updated,
    live_updated,
    coalesce(copies, 0) AS live_rows
FROM expected FULL JOIN held ON id = held.doi
WHERE problem IS NOT NULL
