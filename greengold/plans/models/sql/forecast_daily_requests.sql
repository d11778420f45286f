WITH counts AS (SELECT day, count(*) AS requests FROM {{parse_requests}} GROUP BY day),
usual AS (
    SELECT isodow(day) AS weekday, median(requests) AS level
    FROM counts
    WHERE day BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
    GROUP BY ALL
),
drift AS (
    SELECT least(greatest(coalesce(median(requests / level), 1), 0.95), 1.05)
    FROM counts JOIN usual ON weekday = isodow(day)
    WHERE day BETWEEN DATE '2024-01-17' AND DATE '2024-01-23'
),
week AS (SELECT DATE '2024-01-24' + unnest(range(7))::INTEGER AS day)
SELECT day, coalesce(requests, 0) AS requests, coalesce(level * (FROM drift), 0) AS forecast
FROM week LEFT JOIN counts USING (day) LEFT JOIN usual ON weekday = isodow(day)
