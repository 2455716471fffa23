-- uses: quality_report
SELECT len(failed) = 0 AS passed, len(failed)::INTEGER AS failed_checks,
       coalesce(array_to_string(failed, '; '), '') AS failed_names
FROM (
    SELECT [name FOR name IN [
               'Silver customers have unique IDs',
               'Silver transactions have unique IDs',
               'Every account belongs to a known customer',
               'No negative transaction amounts',
               'Credit scores between 300 and 850',
               'Gold customer_360 matches Silver customer count'
           ] IF list_contains(unordered, name)] AS failed
    FROM (SELECT list("check") FILTER (result = 'FAIL') AS unordered FROM quality_report)
)
