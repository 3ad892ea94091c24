-- The updated appraisal lines of fully matched leads.
SELECT l.row_seq, l.lead_id, k.line_source, stage, loan_cycle,
    CASE
        WHEN m.row_seq IS NOT NULL THEN m.emi
        WHEN regexp_full_match(loan_cycle, 'IGL[2-7]') AND l.cust_id IN (
            SELECT cust_id FROM disbursements WHERE in_portfolio AND loan_product LIKE '%IGL%')
            THEN 850
        WHEN loan_cycle = 'IGL1' THEN 3000
        WHEN regexp_full_match(loan_cycle, 'IGL[2-5]') THEN 4000
        WHEN loan_cycle IN ('MTL', 'MTL R') THEN 1600
        WHEN loan_cycle = 'CTL' THEN 1200
        ELSE entered_emi END AS emi,
    if(m.row_seq IS NULL, entered_flag, m.foir_flag) AS foir_flag,
    if(m.row_seq IS NULL, entered_remarks, m.remarks) AS remarks
FROM appraisal_lines l
JOIN appraisal_keys k ON k.row_seq = l.row_seq
JOIN first_applications a ON a.lead_id = l.lead_id AND stage IS NOT NULL
LEFT JOIN match_obligations m ON m.row_seq = l.row_seq
WHERE NOT EXISTS (
    SELECT 1 FROM match_obligations u WHERE u.lead_id = l.lead_id AND u.match_status = 'unmatched')
