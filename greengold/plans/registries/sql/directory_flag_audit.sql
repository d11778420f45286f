WITH articles AS (
    SELECT
        journal_issn_l AS issn_l,
        journal_is_in_doaj IS TRUE AS flagged,
        try_cast(regexp_extract(year, '^\d{1,4}$') AS INTEGER) AS published,
        [upper(trim(part, ' ')) FOR part IN string_split(journal_issns, ',')] AS issns
    FROM api_live
),
listed AS (SELECT nullif(upper(trim(unnest([issn, e_issn]), ' ')), '') AS number, year FROM doaj_journals),
flagged AS (
    SELECT *, EXISTS (FROM listed WHERE list_contains(issns, number) AND (year IS NULL OR year <= published)) AS covered
    FROM articles
    WHERE issn_l IS NOT NULL AND published IS NOT NULL
)
SELECT
    issn_l,
    count(*) AS num_articles,
    count(*) FILTER (covered) AS num_covered,
    count(*) FILTER (covered AND NOT flagged) AS num_unflagged,
    count(*) FILTER (flagged AND NOT covered) AS num_unsupported
FROM flagged
GROUP BY issn_l
