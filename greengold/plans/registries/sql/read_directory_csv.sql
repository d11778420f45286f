SELECT
    fields[list_position(header, 'Journal title')] AS title,
    fields[list_position(header, 'Alternative title')] AS alt_title,
    fields[list_position(header, 'Journal ISSN (print version)')] AS issn,
    fields[list_position(header, 'Journal EISSN (online version)')] AS e_issn,
    try_cast(regexp_extract(
        fields[list_position(header, 'When did the journal start to publish all content using an open license?')],
        '^\d{1,4}$'
    ) AS INTEGER) AS year,
    fields[list_position(header, 'Journal license')] AS license
FROM {{saved_csv_records}}
WHERE feed = 'journal_directory'
