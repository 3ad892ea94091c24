-- Per branch, the approvals whose modelled income is above the declared one.
SELECT branch_key, count(*) AS n_leads, count(*) FILTER (approved) AS n_approved,
    count(*) FILTER (approved AND gap IS NULL) AS n_undeclared, count(*) FILTER (gap > 0) AS n_raised,
    coalesce(sum(gap) FILTER (gap > 0), 0) AS total_gap, median(gap) FILTER (gap > 0) AS median_gap
FROM (
    SELECT coalesce(upper($trimmed(branch)), '(none)') AS branch_key,
        decision LIKE 'Approve%' AS approved,
        CASE WHEN approved AND declared_income > 0 THEN modelled_income - declared_income END AS gap
    FROM underwrite JOIN leads USING (lead_id)
)
GROUP BY 1
