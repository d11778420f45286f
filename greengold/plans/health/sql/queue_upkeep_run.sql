WITH given AS (SELECT *, false AS released FROM work_queues),
unstuck AS {{unstick_queues}},
maintained AS (WITH work_queues AS (SELECT * EXCLUDE (released) FROM unstuck) FROM {{queue_maintenance}})
SELECT 'before' AS stage, * FROM (WITH work_queues AS (FROM given) FROM {{claims_and_volatility}})
UNION ALL
SELECT 'unstuck', * FROM (WITH work_queues AS (FROM unstuck) FROM {{claims_and_volatility}})
UNION ALL
SELECT 'maintained', * FROM (WITH work_queues AS (FROM maintained) FROM {{claims_and_volatility}})
