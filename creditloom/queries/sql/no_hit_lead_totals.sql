-- Each lead's figures under the no-hit policy.
SELECT lead_id, count(row_seq) AS accounts,
    round(coalesce(sum(past_due) FILTER (mfi AND duplicate_rank = 1), 0), 6) AS mfi_past_due,
    round(coalesce(sum(final_emi) FILTER (duplicate_rank = 1), 0), 6) AS final_total,
    round(coalesce(sum(adjusted_emi), 0), 6) AS adjusted_total,
    round(coalesce(sum(CASE
        WHEN kept AND (group_loan OR member_loan) THEN balance / if(balance > 1500000, 15, 10)
        WHEN mfi AND (kept OR final_remark = 'Account closed' AND year(opened) >= 2023) THEN balance
        END) FILTER (NOT home), 0), 6) AS exposure,
    count(DISTINCT [institution]) FILTER (mfi AND NOT home AND kept AND adjusted_emi > 0) AS lenders,
    count(DISTINCT [institution]) FILTER (mfi AND NOT home AND final_emi > 0) AS shown_lenders
FROM leads
LEFT JOIN (
    SELECT w.*, institution, mfi, home, group_loan, member_loan, opened, duplicate_rank,
        $on_list(w.final_remark, exposure_remark) AS kept
    FROM no_hit_loanwise w
    JOIN account_context USING (row_seq)
    JOIN no_hit_tradelines USING (row_seq)
    JOIN no_hit_adjusted_emi USING (row_seq)
) USING (lead_id)
GROUP BY lead_id
