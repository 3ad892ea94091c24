-- Each lead's first row in the run date's snapshot.
SELECT * EXCLUDE (row_seq)
FROM applications
WHERE snapshot_date = DATE '2026-10-07'
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY row_seq) = 1
