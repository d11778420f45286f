-- The scrape group of each publisher in a relation "names", which the surrounding statement defines.
WITH rules(number, name, phrases) AS (
    VALUES
        (1, 'Elsevier', ['elsevier']),
        (2, 'Wiley', ['wiley']),
        (3, 'Springer', ['springer']),
        (4, 'Taylor & Francis', ['informa']),
        (4, 'Taylor & Francis', ['taylor', '(?-i:francis)']),
        (5, 'OUP', ['oxford university press']),
        (6, 'SAGE', ['sage publication.*'])
)
SELECT publisher, (
    SELECT arg_min(name, number)
    FROM rules
    WHERE list_bool_and([
        regexp_matches(publisher, '(?i)(^|[^\pL\p{Nd}_])(' || phrase || ')($|[^\pL\p{Nd}_])') FOR phrase IN phrases
    ])
) AS scrape_group
FROM (SELECT DISTINCT publisher FROM names)
