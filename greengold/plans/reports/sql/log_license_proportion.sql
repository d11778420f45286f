SELECT
    TIMESTAMP '2024-01-31' AS time,
    avg((best_oa_location.license IS NOT NULL)::INTEGER) AS proportion_of_dois_with_license
FROM api_live
