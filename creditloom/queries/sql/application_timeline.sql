-- Each lead's spells in one condition, from all snapshots at once.
WITH snapshots AS (
    SELECT *, false AS delivered FROM applications
    UNION ALL BY NAME SELECT *, DATE '2026-10-08' AS snapshot_date, true AS delivered FROM next_applications
), last_rows AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no, $date(coapp_cb_date) AS coapp_pull
    FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY lead_id, snapshot_date ORDER BY delivered DESC, row_seq DESC) = 1
), judged AS (
    SELECT lead_id, snapshot_date, day_no, stage, branch_name,
        CASE
            WHEN stage IS DISTINCT FROM 'CUSTOMER ON BOARDING CREATION' THEN NULL
            WHEN cb_date < snapshot_date - 45 THEN 'App CB expired'
            WHEN (coapp_pull BETWEEN snapshot_date - 60 AND DATE '2030-12-31') IS NOT TRUE
                THEN 'Co-app CB expired'
            WHEN $missing(mfi_credit_score)
                OR NOT $missing(cb_remarks) AND cb_remarks <> 'Consumer record not found' THEN 'CB Repull'
            WHEN $missing(cams_date) THEN 'CAMS not filled'
            ELSE '' END AS bureau_comment
    FROM last_rows
), islands AS (
    SELECT *,
        day_no - row_number() OVER (PARTITION BY lead_id, stage, bureau_comment ORDER BY day_no) AS island
    FROM judged
), spells AS (
    SELECT lead_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS n_days,
        stage, bureau_comment, last(branch_name ORDER BY day_no) AS branch_name, max(day_no) AS last_no
    FROM islands GROUP BY lead_id, stage, bureau_comment, island
)
SELECT * EXCLUDE (last_no),
    CASE
        WHEN last_no = (SELECT max(day_no) FROM judged) THEN 'open'
        WHEN EXISTS (FROM judged j WHERE j.lead_id = s.lead_id AND day_no = last_no + 1) THEN 'changed'
        WHEN EXISTS (FROM judged j WHERE j.lead_id = s.lead_id AND day_no > last_no) THEN 'gap'
        ELSE 'left' END AS ended_by
FROM spells s
