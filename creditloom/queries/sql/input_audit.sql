-- The issues in each lead's bureau input.
SELECT lead_id, issue, count(*) AS n_rows
FROM (
    SELECT lead_id, 'no_age' AS issue FROM leads WHERE dob IS NULL
    UNION ALL SELECT lead_id, 'no_pull' FROM leads WHERE ccr_date IS NULL OR retail_date IS NULL
    UNION ALL SELECT lead_id, 'no_tradelines' FROM leads ANTI JOIN tradelines USING (lead_id)
    UNION ALL SELECT lead_id, 'unknown_lead' FROM tradelines ANTI JOIN leads USING (lead_id)
    UNION ALL SELECT lead_id, 'closed_before_opened' FROM tradelines
        WHERE date_closed > DATE '1970-01-01' AND date_closed < date_opened
    UNION ALL SELECT lead_id, 'undated' FROM tradelines
        WHERE date_opened IS NULL OR date_reported IS NULL
)
GROUP BY ALL
