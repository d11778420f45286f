WITH dumped AS {{dumped_articles}}
SELECT doi, updated, oa_status, json_data, dump_time
FROM dumped
WHERE NOT EXISTS (FROM dumped later WHERE later.doi = dumped.doi AND later.dump_time > dumped.dump_time)
UNION ALL
SELECT doi, updated, oa_status, json_data, NULL FROM api_live ANTI JOIN dumped USING (doi)
