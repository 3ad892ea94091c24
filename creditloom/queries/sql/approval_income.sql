-- The income that each cleared candidate would need, and its brackets.
SELECT row_seq, lead_id, foir, new_income,
    CASE WHEN prior_income > 75000 THEN 'HIGH' WHEN prior_income > 25000 THEN 'NQA' ELSE 'QA' END
        AS old_bracket,
    CASE WHEN basis > 75000 THEN 'HIGH' WHEN basis > 25000 THEN 'NQA' WHEN basis <= 25000 THEN 'QA' END
        AS new_bracket
FROM (
    SELECT *, revised_installment AS i, coalesce(i / nullif(household_income, 0), 0) AS foir,
        CASE WHEN foir > 0.5 THEN least($half_even(i / 0.47, 100),
            if(i <= 12500, 25000, NULL), if(i <= 36500, 75000, NULL)) END AS needed,
        if(prior_income IS NULL, needed, greatest(needed, prior_income, household_income))
            AS new_income,
        coalesce(new_income, household_income) AS basis
    FROM approval_candidates WHERE route = 'Passed'
)
