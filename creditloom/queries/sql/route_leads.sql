-- The day's applications with their stored label and route.
SELECT row_seq, lead_id, stored_label,
    CASE
        WHEN bureau_issue THEN 'CB Issues'
        WHEN bureau_comment = 'CAMS not filled' OR stored_label IS NULL
            OR (scored_cb_date = cb_date) IS NOT TRUE THEN 'Model Run'
        WHEN $on_list(stored_label, rejection) THEN 'Rejections' END AS route
FROM (
    SELECT b.*, cb_date, scored_cb_date,
        if(decision = 'Rejection- OD', 'Reject- OD',
            regexp_replace(decision, '^(Poor Credit Score|Overdue&WriteOff) -.*', '\1', 's'))
            AS stored_label
    FROM bureau_status b
    JOIN applications USING (row_seq, lead_id)
    LEFT JOIN consolidate_history USING (lead_id)
    WHERE b.snapshot_date = DATE '2026-10-07'
)
