WITH names AS {{articles_with_report_group}}
SELECT
    publisher,
    count(*) AS num_articles,
    report_group,
    coalesce(scraped.scrape_group, 'other') AS scrape_group,
    scraped.scrape_group IS DISTINCT FROM CASE
        WHEN report_group IN ('Elsevier', 'Wiley', 'Springer', 'Taylor & Francis', 'OUP', 'SAGE') THEN report_group
    END AS disagree
FROM names JOIN {{scrape_groups}} scraped USING (publisher)
GROUP BY ALL
