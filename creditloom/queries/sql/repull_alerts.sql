-- The days on which a lead's bureau pull changed.
SELECT lead_id, snapshot_date, cb_date, lag(snapshot_date) OVER days AS previous_snapshot,
    lag(cb_date) OVER days AS previous_cb_date
FROM last_applications
WHERE cb_date IS NOT NULL
WINDOW days AS (PARTITION BY lead_id ORDER BY snapshot_date)
QUALIFY cb_date <> previous_cb_date
