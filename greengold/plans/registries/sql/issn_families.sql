WITH RECURSIVE named AS (
    SELECT list_concat([journal_issn_l], string_split(journal_issns, ',')) AS together FROM api_live
    UNION
    SELECT [issn, e_issn] FROM doaj_journals
),
mentions AS (
    FROM (SELECT together, upper(trim(unnest(together), ' ')) AS issn FROM named)
    WHERE regexp_full_match(issn, '\d{4}-\d{3}[\dX]')
),
links AS (SELECT DISTINCT a.issn, b.issn AS other FROM mentions a JOIN mentions b USING (together)),
reached AS (
    SELECT issn, other FROM links
    UNION
    SELECT reached.issn, links.other FROM reached JOIN links ON reached.other = links.issn
)
SELECT issn, min(other) AS family, count(*) AS family_size FROM reached GROUP BY issn
