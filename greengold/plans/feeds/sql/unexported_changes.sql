SELECT *
FROM pub LEFT JOIN daily_export_dates USING (id)
WHERE updated > TIMESTAMP '1043-01-01' AND last_changed_date > coalesce(last_exported_update, '-infinity')
