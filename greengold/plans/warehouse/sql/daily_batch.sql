WITH lines AS (
    SELECT NULL::TIMESTAMP AS dump_time, response_jsonb AS line
    FROM pub
    WHERE updated BETWEEN TIMESTAMP '2024-01-31' - INTERVAL 2 DAY AND TIMESTAMP '2024-01-31'
)
SELECT * FROM {{typed_articles}}
