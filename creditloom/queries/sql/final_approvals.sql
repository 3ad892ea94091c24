-- Each approved lead's outcome before payout.
SELECT row_seq, lead_id, cust_id, if(verdict = 'capped', 'NQA- IC', verdict) AS outcome,
    household_income, if(verdict = 'capped', 75000, new_income) AS modelled_income
FROM (
    SELECT c.*, new_income,
        CASE
            WHEN route <> 'Passed' THEN route
            WHEN old_bracket = 'QA' AND new_bracket = 'NQA' AND loan_type = 'Mid Loan'
                THEN 'On hold (MTL NQA)'
            WHEN old_bracket = 'QA' AND new_bracket = 'NQA' AND disbursed_on > DATE '2025-10-07'
                THEN 'On hold (Recent QA)'
            WHEN new_income > 75000 AND loan_type = 'MTL' AND prior_income < 25000
                AND revised_installment <= 365000 THEN 'capped'
            WHEN new_income > 75000 OR prior_income > 75000 THEN 'On Hold (High Income)'
            WHEN new_income = household_income THEN 'Approve'
            WHEN new_bracket = 'QA' THEN 'QA- IC'
            WHEN new_bracket = 'NQA' THEN 'NQA- IC'
            ELSE 'Approve' END AS verdict
    FROM approval_candidates c
    JOIN demographics USING (row_seq)
    LEFT JOIN approval_income USING (row_seq)
)
