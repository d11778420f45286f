-- The figures of a relation "work_queues" with the column released, which the surrounding statement defines.
SELECT
    interval_hours,
    (SELECT count(started) FROM work_queues) AS claimed,
    (SELECT count(*) FROM work_queues WHERE work_queues.released) AS released,
    updated,
    changed
FROM {{log_volatility}}
