SELECT journal_issn_l AS issn_l, year
FROM api_live
GROUP BY ALL
HAVING bool_or(journal_is_in_doaj) AND journal_issn_l || year IS NOT NULL
