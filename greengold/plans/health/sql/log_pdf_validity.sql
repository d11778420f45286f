-- An unchecked link is taken to be a PDF that answers with status 200.
WITH links AS (SELECT is_pdf, if(is_pdf IS NULL, 200, http_status) AS status FROM pdf_url)
SELECT
    TIMESTAMP '2024-01-31' AS time,
    count(*) AS num_urls,
    sum(coalesce(is_pdf, true)::INTEGER)::BIGINT AS num_valid_pdfs,
    sum((status IS NOT NULL)::INTEGER)::BIGINT AS num_responses,
    sum(if(status = 200, 1, 0))::BIGINT AS num_200,
    sum((is_pdf IS NULL)::INTEGER)::BIGINT AS num_unchecked_pdfs,
    num_urls - num_valid_pdfs AS num_invalid_pdfs
FROM links
