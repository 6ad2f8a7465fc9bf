-- House and Senate ballot names split.
SELECT 'H' AS cand_office, candidate, split_part(candidate, ' ', 1) AS cand_first_name,
       string_split(candidate, ' ')[-1] AS cand_last_name
FROM house_results
UNION ALL
SELECT 'S', candidate, split_part(candidate, ' ', 1), string_split(candidate, ' ')[-1]
FROM senate_results
