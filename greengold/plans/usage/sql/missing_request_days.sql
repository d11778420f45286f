WITH calendar AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-01-29', INTERVAL 1 DAY))::DATE AS day)
SELECT day, day = min(day) OVER () AS is_earliest
FROM calendar ANTI JOIN {{parse_requests}} USING (day)
