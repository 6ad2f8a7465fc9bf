-- Presidential ballot names split.
SELECT candidate, string_split(candidate, ' ')[-1] AS cand_first_name,
       replace(split_part(candidate, ' ', 1), ',', '') AS cand_last_name
FROM president_results
