-- Rows and leads per day, state and bureau comment.
SELECT b.snapshot_date, coalesce(upper($trimmed(state_name)), '(none)') AS state_key, bureau_comment,
    count(*) AS n_rows, count(DISTINCT b.lead_id) AS n_leads
FROM bureau_status b JOIN applications USING (row_seq)
GROUP BY ALL
