SELECT
    s.title AS stored_title, s.issn AS stored_issn, s.e_issn AS stored_e_issn, s.year AS stored_year,
    f.title AS feed_title, f.issn AS feed_issn, f.e_issn AS feed_e_issn, f.year AS feed_year,
    CASE WHEN s.issn = f.issn THEN 'issn' WHEN s.e_issn = f.e_issn THEN 'e_issn' ELSE 'title' END AS matched_on
FROM doaj_journals s
JOIN {{read_directory_csv}} f
    ON s.issn = f.issn
    OR s.e_issn = f.e_issn
    OR (s.title = f.title AND coalesce(s.issn, s.e_issn, f.issn, f.e_issn) IS NULL)
