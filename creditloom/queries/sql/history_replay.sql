-- Each lead's fate when the history is rebuilt day by day.
WITH RECURSIVE calendar AS (
    SELECT snapshot_date AS today, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS yesterday,
        row_number() OVER (ORDER BY snapshot_date) AS day_no
    FROM (SELECT DISTINCT snapshot_date FROM applications)
), offers AS (
    SELECT * FROM (
        SELECT lead_id, row_seq, scored_cb_date, (
            SELECT min(day_no) FROM calendar
            WHERE day_no > 1 AND today > coalesce(decided_on, DATE '2026-10-06')) AS day_no
        FROM decision_history
    )
    QUALIFY row_number() OVER (PARTITION BY lead_id, day_no ORDER BY row_seq DESC) = 1
), replay(lead_id, day_no, row_seq, scored_cb_date, kept, evictions, last_evicted) AS (
    SELECT DISTINCT lead_id, 1::BIGINT, NULL::BIGINT, NULL::TIMESTAMP, false, 0::BIGINT, NULL::DATE
    FROM decision_history
    UNION ALL
    SELECT lead_id, day_no, seq, scored, present AND NOT evicted, evictions + evicted::INT,
        if(evicted, today, last_evicted)
    FROM (
        SELECT r.lead_id, c.day_no, today, evictions, last_evicted,
            coalesce(o.row_seq, r.row_seq) AS seq, kept OR o.row_seq IS NOT NULL AS present,
            coalesce(if(present, earlier.cb_date, NULL),
                if(o.row_seq IS NULL, r.scored_cb_date, o.scored_cb_date)) AS scored,
            present AND later.cb_date IS NOT NULL AND scored IS DISTINCT FROM later.cb_date AS evicted
        FROM replay r
        JOIN calendar c ON c.day_no = r.day_no + 1
        LEFT JOIN offers o ON o.lead_id = r.lead_id AND o.day_no = c.day_no
        LEFT JOIN last_applications earlier
            ON earlier.lead_id = r.lead_id AND earlier.snapshot_date = yesterday
        LEFT JOIN last_applications later ON later.lead_id = r.lead_id AND later.snapshot_date = today
    )
)
SELECT * EXCLUDE (day_no) FROM replay
WHERE row_seq IS NOT NULL AND day_no = (SELECT max(day_no) FROM calendar)
