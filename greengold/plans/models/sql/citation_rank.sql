WITH RECURSIVE cited AS (
    SELECT DISTINCT
        id AS source,
        lower(unnest(try_cast(crossref_api_raw_new AS JSON) ->> '$.reference[*].DOI')) AS target
    FROM pub
),
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS degree
    FROM cited
    WHERE target != source AND target IN (SELECT id FROM pub)
),
ranks(step, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM pub
    UNION ALL
    SELECT
        step + 1,
        id,
        (0.15 + 0.85 * sum(if(id IN (SELECT source FROM edges), 0, score)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0)
    FROM ranks
    LEFT JOIN (
        SELECT target AS id, sum(score / degree) AS received FROM edges JOIN ranks ON id = source GROUP BY target
    ) USING (id)
    WHERE step < 20
)
SELECT id, (SELECT count(*) FROM edges WHERE target = id) AS num_citations, score FROM ranks WHERE step = 20
