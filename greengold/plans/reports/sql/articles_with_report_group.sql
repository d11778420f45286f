-- The groups and the phrases that identify them. Of those that match, the one with the lowest number wins.
WITH rules(number, name, phrases) AS (
    VALUES
        (1, 'Elsevier', ['elsevier']),
        (2, 'Wiley', ['wiley']),
        (3, 'Springer', ['springer']),
        (4, 'Taylor & Francis', ['informa']),
        (4, 'Taylor & Francis', ['taylor', 'francis']),
        (5, 'OUP', ['oxford university press']),
        (6, 'SAGE', ['sage publication\w*']),
        (7, 'MDPI AG', ['(?-i:MDPI)']),
        (8, 'IEEE', ['institute of electrical and electronics engineers|ieee']),
        (9, 'American Chemical Society', ['american chemical society']),
        (10, 'IOP Publishing', ['iop publishing']),
        (11, 'Wolters Kluwer Health', ['wolters kluwer health']),
        (12, 'Royal Society of Chemistry', ['royal society of chemistry']),
        (13, 'Cambridge University Press', ['cambridge university press']),
        (14, 'Georg Thieme Verlag KG', ['georg thieme']),
        (15, 'Public Library of Science', ['public library of science']),
        (16, 'BMJ Publishing', ['bmj publishing']),
        (17, 'Walter de Gruyter', ['walter de gruyter']),
        (18, 'SciELO', ['scielo']),
        (19, 'Hindawi Limited', ['hindawi limited']),
        (20, 'EDP Sciences', ['edp sciences'])
),
named AS (
    SELECT publisher, (
        SELECT arg_min(name, number)
        FROM rules
        WHERE list_bool_and([regexp_matches(publisher, '(?i)\b(' || phrase || ')\b') FOR phrase IN phrases])
    ) AS report_group
    FROM (SELECT DISTINCT publisher FROM api_live)
)
SELECT * FROM api_live LEFT JOIN named USING (publisher)
