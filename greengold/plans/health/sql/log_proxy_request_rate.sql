WITH statistics AS (
    SELECT *, try_cast(body AS JSON) -> '$.results[0].clean' AS clean FROM saved_downloads WHERE feed = 'proxy_stats'
)
SELECT
    download_id,
    fetched_at - INTERVAL 12 HOUR AS window_start,
    fetched_at AS window_end,
    clean::BIGINT // 12 AS requests_per_hr
FROM statistics
WHERE json_type(clean) IN ('BIGINT', 'UBIGINT')
