WITH named AS (
    SELECT *, try_strptime(regexp_extract(file_path, '([^/]*)\.tsv\.gz$', 1), '%Y-%m-%d-%H') AS file_hour
    FROM request_logs
)
SELECT *, file_hour::DATE AS day
FROM named
WHERE file_path = CASE
    WHEN file_hour < DATE '2019-08-17' THEN strftime(file_hour, 'logs/%Y-%m-%d-%H.tsv.gz')
    ELSE strftime(file_hour, 'logs/dt=%Y-%m-%d/%Y-%m-%d-%H.tsv.gz')
END
