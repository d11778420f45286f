SELECT TIMESTAMP '2024-01-31' AS time, TIMESTAMP '2024-02-01 08:00:00' AS next_export, count(*) AS num_dois
FROM pub
WHERE last_changed_date BETWEEN TIMESTAMP '2024-01-23 08:00:00' AND TIMESTAMP '2024-02-01 08:00:00'
    AND updated > TIMESTAMP '1043-01-01'
