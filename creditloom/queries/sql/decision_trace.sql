-- Each lead's label and income after each of the five stages.
SELECT *, step_no > 1 AND (decision <> lag(decision) OVER stages
    OR income IS DISTINCT FROM lag(income) OVER stages) AS changed
FROM (
    SELECT lead_id, unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['first', 'override', 'reassessment', 'income_gates', 'lender_rule']) AS step_name,
        unnest([first_label, override_label, reassessed_label, gated_label, u.decision]) AS decision,
        unnest([first_income, first_income, u.modelled_income, u.modelled_income, u.modelled_income])
            AS income
    FROM underwrite u
    JOIN policy_checks USING (lead_id)
    JOIN first_decision USING (lead_id)
    JOIN income_reassessment USING (lead_id)
    JOIN income_gates USING (lead_id)
)
WINDOW stages AS (PARTITION BY lead_id ORDER BY step_no)
