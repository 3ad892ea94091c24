-- The applications in each work queue.
SELECT
    unnest(['complete'] || CASE
        WHEN action = 'Model Run' AND loan_cycle = 'IGL1' THEN ['to_score']
        WHEN action = 'Model Run' THEN ['to_score', 'repeat_cycle']
        WHEN action = 'Rejections' THEN ['rejections']
        WHEN action IN ('FA', 'AA', 'FA-OD', 'AA-OD', 'QA IC-FA', 'QA IC-AA', 'NQA IC-FA')
            THEN ['approvals']
        ELSE [] END) AS queue_name,
    row_seq, lead_id, cust_id, loan_cycle, state_name, branch_name, action, stored_label,
    modelled_income
FROM triage JOIN applications USING (row_seq, lead_id)
