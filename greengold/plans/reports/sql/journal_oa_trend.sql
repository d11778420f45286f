WITH points AS (
    SELECT
        journal_issn_l AS issn_l,
        try_cast(regexp_extract(year, '^\d{1,4}$') AS INTEGER) AS x,
        (oa_status != 'closed')::INTEGER AS y
    FROM api_live
)
SELECT
    issn_l,
    count(DISTINCT x) AS num_years,
    count(*) AS num_dois,
    avg(y) AS oa_rate,
    CASE WHEN abs(regr_slope(y, x)) < 1e-9 THEN 0 ELSE regr_slope(y, x) END AS slope
FROM points
WHERE issn_l IS NOT NULL AND y IS NOT NULL AND x <= 2024
GROUP BY issn_l
HAVING num_years >= 3
