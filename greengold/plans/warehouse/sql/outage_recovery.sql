WITH due AS (
    SELECT id, response_jsonb FROM pub
    WHERE id IN (SELECT doi FROM {{warehouse_reconciliation}} WHERE problem IN ('missing', 'stale', 'duplicate'))
        AND json_type(try_cast(response_jsonb AS JSON)) = 'OBJECT'
),
lines AS (SELECT NULL AS dump_time, response_jsonb AS line FROM due),
batch AS (SELECT doi, updated FROM {{typed_articles}}),
live AS (FROM batch UNION ALL SELECT doi, updated FROM api_live ANTI JOIN batch USING (doi)),
history AS (FROM batch UNION ALL SELECT doi, updated FROM api_history ANTI JOIN batch USING (doi, updated)),
missed AS (SELECT id FROM {{unexported_changes}} WHERE last_changed_date <= TIMESTAMP '2024-01-31'),
flagged AS (
    SELECT id, last_changed_date, id IN (SELECT id FROM due) AS reloaded, id IN (FROM missed) AS staged FROM pub
)
SELECT
    id,
    reloaded,
    staged,
    (SELECT count(*) FROM live WHERE doi = id) AS live_rows,
    (SELECT count(*) FROM history WHERE doi = id) AS history_rows,
    (SELECT max(updated) FROM live WHERE doi = id) AS live_updated,
    if(staged, last_changed_date, last_exported_update) AS last_exported_update
FROM flagged LEFT JOIN daily_export_dates USING (id)
WHERE reloaded OR staged
