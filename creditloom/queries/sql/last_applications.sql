-- Each lead's last row in each snapshot.
SELECT lead_id, snapshot_date, cb_date, cams_date, stage
FROM applications
QUALIFY row_number() OVER (PARTITION BY lead_id, snapshot_date ORDER BY row_seq DESC) = 1
