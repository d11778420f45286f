SELECT id, last_changed_date, last_exported_update, last_changed_date >= TIMESTAMP '2024-01-22' AS in_weekly_feed
FROM {{unexported_changes}}
WHERE last_changed_date < TIMESTAMP '2024-01-29' AND response_jsonb IS NOT NULL
