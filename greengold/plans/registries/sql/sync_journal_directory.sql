WITH stored AS MATERIALIZED (SELECT *, row_number() OVER () AS stored_id FROM doaj_journals),
feed AS MATERIALIZED (SELECT *, row_number() OVER () AS feed_id FROM {{read_directory_csv}}),
pairs AS (
    SELECT stored_id, feed_id, 1 AS preference FROM stored JOIN feed USING (issn)
    UNION ALL
    SELECT stored_id, feed_id, 2 FROM stored JOIN feed USING (e_issn)
    UNION ALL
    SELECT stored_id, feed_id, 3 FROM stored s JOIN feed f USING (title)
    WHERE coalesce(s.issn, s.e_issn, f.issn, f.e_issn) IS NULL
)
SELECT f.title, f.alt_title, s.issn, s.e_issn, f.year, f.license, 'updated' AS action
FROM pairs JOIN stored s USING (stored_id) JOIN feed f USING (feed_id)
QUALIFY row_number() OVER (
    PARTITION BY stored_id ORDER BY preference, f.title, f.alt_title, f.issn, f.e_issn, f.year, f.license
) = 1
UNION ALL
SELECT * EXCLUDE (feed_id), 'inserted'
FROM feed
WHERE feed_id NOT IN (SELECT feed_id FROM pairs) AND coalesce(title, issn, e_issn) IS NOT NULL
