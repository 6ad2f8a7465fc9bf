-- Registry without exact repeated rows.
SELECT DISTINCT * FROM candidates
