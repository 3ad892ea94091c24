-- The history without the leads whose bureau report was pulled again.
SELECT h.* EXCLUDE (row_seq) REPLACE (
        coalesce(decided_on, DATE '2026-10-07') AS decided_on,
        coalesce(yesterday.cb_date, h.scored_cb_date) AS scored_cb_date),
    today.cb_date AS fresh_cb_date,
    coalesce(coalesce(yesterday.cb_date, h.scored_cb_date) = today.cb_date, false) AS same_pull,
    today.cams_date, today.stage
FROM last_history_rows h
LEFT JOIN last_applications today
    ON today.lead_id = h.lead_id AND today.snapshot_date = DATE '2026-10-07'
LEFT JOIN last_applications yesterday
    ON yesterday.lead_id = h.lead_id AND yesterday.snapshot_date = DATE '2026-10-06'
WHERE same_pull OR today.cb_date IS NULL
