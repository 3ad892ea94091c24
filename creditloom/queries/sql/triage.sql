-- Each application's action for the day.
SELECT row_seq, lead_id, bureau_comment, stored_label,
    coalesce(route, CASE
        WHEN n > 25000 AND n <= 75000 AND loan_cycle = 'MTL' AND (prior_income > 25000) IS NOT TRUE
            THEN 'On hold (MTL NQA)'
        WHEN n > 25000 AND n <= 75000 AND prior_income <= 25000 AND disbursed_on > DATE '2025-10-07'
            THEN 'On hold (Recent QA)'
        WHEN NOT needs_change THEN if(listed, tag || '-OD', tag)
        WHEN n > 75000 THEN if(tag = 'AA', 'Manual review', 'Manual Slashing')
        ELSE if(n <= 25000, 'QA IC-', 'NQA IC-') || if(listed, 'OD', tag) END) AS action,
    $half_even(n, 100) AS modelled_income
FROM (
    SELECT *, target_income AS n,
        if(lead_id IN (SELECT lead_id FROM lead_lists WHERE list_name = 'approved'), 'AA', 'FA') AS tag
    FROM route_leads
    JOIN bureau_status USING (row_seq, lead_id)
    JOIN applications USING (row_seq, lead_id)
    LEFT JOIN triage_income USING (row_seq, lead_id)
)
