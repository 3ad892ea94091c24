-- The rows that each sheet of each branch's workbook must hold.
SELECT branch_key,
    unnest(['Approvals', 'FOIR', 'Loanwise Adjustment Sheet', 'Model Output']) AS sheet_name,
    unnest([false, false, false, true]) AS hidden,
    unnest([approvals, review, loans, decided]) AS n_rows
FROM (
    SELECT coalesce(upper($trimmed(u.branch)), '(none)') AS branch_key,
        count(*) FILTER (list_name = 'approvals') AS approvals,
        count(*) FILTER (list_name = 'review') AS review,
        sum(accounts)::BIGINT AS loans, count(*) AS decided
    FROM underwrite u JOIN lead_totals USING (lead_id) LEFT JOIN decision_extracts USING (lead_id)
    GROUP BY 1
)
