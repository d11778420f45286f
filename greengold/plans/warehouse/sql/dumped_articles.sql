WITH lines AS {{repair_text_dump}}
SELECT * FROM {{typed_articles}}
