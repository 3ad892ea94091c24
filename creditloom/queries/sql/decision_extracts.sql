-- The leads on the three decision lists.
SELECT
    CASE
        WHEN decision LIKE '%Approve%' THEN 'approvals'
        WHEN decision = 'FOIR' THEN 'review'
        WHEN decision IN ('Poor Credit Score', 'Overdue&WriteOff') THEN 'score_overdue' END
        AS list_name,
    lead_id, product, u.cust_id, u.state_name, branch, first_name
FROM underwrite u JOIN leads USING (lead_id)
WHERE list_name IS NOT NULL
