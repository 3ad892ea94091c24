-- The tables that a day publishes, and their sizes.
SELECT DATE '2026-10-07' AS run_date, report, table_name,
    table_name IN ('decisions', 'complete') AS hidden, count(lead_id) AS n_rows
FROM (
    SELECT 'history' AS report, 'history' AS table_name
    UNION ALL
    SELECT 'triage', unnest(['to_score', 'rejections', 'approvals', 'repeat_cycle', 'complete'])
    UNION ALL
    SELECT 'underwriting', unnest(['decisions', 'loanwise', 'approvals', 'review', 'score_overdue'])
    UNION ALL
    SELECT 'final_approvals', unnest(['passed', 'kyc_failed', 'not_filled', 'complete'])
)
LEFT JOIN (
    SELECT 'history' AS report, 'history' AS table_name, lead_id FROM consolidate_history
    UNION ALL SELECT 'triage', queue_name, lead_id FROM triage_queues
    UNION ALL SELECT 'underwriting', 'decisions', lead_id FROM underwrite
    UNION ALL SELECT 'underwriting', 'loanwise', lead_id FROM loanwise_report
    UNION ALL SELECT 'underwriting', list_name, lead_id FROM decision_extracts
    UNION ALL SELECT 'final_approvals', 'complete', lead_id FROM final_approvals
    UNION ALL SELECT 'final_approvals', CASE route WHEN 'Passed' THEN 'passed'
        WHEN 'KYC/ Bank Issue' THEN 'kyc_failed' ELSE 'not_filled' END, lead_id
    FROM approval_candidates
) USING (report, table_name)
GROUP BY ALL
