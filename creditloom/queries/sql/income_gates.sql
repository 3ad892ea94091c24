-- Each fresh lead's label after the income gates.
SELECT lead_id,
    CASE
        WHEN reassessed_label IN ('Approve- OD', 'Approve After IC- OD') AND modelled_income > 75000
            THEN 'Reject- OD'
        WHEN reassessed_label IN ('Approve', 'Approve After Income Reassessment')
            AND modelled_income > if(monthly_income > 25000, 75000, 25000) THEN 'FOIR'
        ELSE reassessed_label END AS gated_label
FROM income_reassessment JOIN prepared_leads USING (lead_id)
