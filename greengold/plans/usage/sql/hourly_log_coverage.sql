WITH lines AS {{archived_lines}},
hours AS (SELECT day, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT day FROM lines))
SELECT
    hours.day,
    hour,
    format('logs/{}{}-{:02d}.tsv.gz', if(hours.day < DATE '2019-08-17', '', 'dt=' || hours.day || '/'), hours.day, hour)
        AS file_path,
    count(line) AS num_lines,
    max(delivered_at) AS delivered_at
FROM hours LEFT JOIN lines ON file_hour = hours.day + to_hours(hour)
GROUP BY hours.day, hour
