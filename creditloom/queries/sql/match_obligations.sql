-- Each obligation line with the first account that it matches.
WITH quoted AS (
    SELECT k.*, report_id IS NOT DISTINCT FROM first(report_id) OVER (
        PARTITION BY k.lead_id, k.line_source ORDER BY k.row_seq) AS same_report
    FROM appraisal_keys k JOIN appraisal_lines USING (row_seq)
    WHERE k.line_source IS DISTINCT FROM 'MFI'
), paired AS (
    SELECT l.row_seq, l.lead_id, l.balance_key <= 0 AS paid_off, min(a.row_seq) AS account_seq
    FROM quoted l
    LEFT JOIN account_keys a ON a.lead_id = if(same_report, l.lead_id, NULL)
        AND a.line_source IS NOT DISTINCT FROM l.line_source
        AND a.opened_key = l.opened_key AND a.reported_key = l.reported_key
        AND a.sanction_key = l.sanction_key AND a.balance_key = l.balance_key
    GROUP BY ALL
)
SELECT p.row_seq, p.lead_id,
    if(account_seq IS NULL, if(paid_off, 'zero_balance', 'unmatched'), 'matched') AS match_status,
    account_seq, coalesce(adjusted_emi, if(paid_off, 0, NULL)) AS emi,
    CASE WHEN in_foir THEN '1' WHEN NOT in_foir OR paid_off THEN '2' END AS foir_flag,
    if(final_remark = 'SHG not considered', '-',
        coalesce(final_remark, if(paid_off, 'Balance is 0', NULL))) AS remarks
FROM paired p LEFT JOIN adjusted_emi a ON a.row_seq = account_seq
