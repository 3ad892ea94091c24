-- Each account of a fresh lead with all its stages, and the checks that it feeds.
SELECT *, balance / if(balance > 1500000, 15, 10) AS share,
    CASE
        WHEN home THEN NULL
        WHEN NOT $on_list(final_remark, exposure_remark)
            THEN CASE WHEN mfi AND final_remark = 'Loss' THEN 'loss' END
        WHEN group_loan THEN 'shg_group'
        WHEN member_loan AND balance >= 150000 THEN 'shg_individual'
        WHEN mfi THEN 'ordinary' END AS exposure_part,
    mfi AND NOT home AND $on_list(final_remark, lender_remark) AS in_lenders,
    mfi AND duplicate_rank = 1 AND final_remark NOT IN (
        'Old Loan', 'Old Gold Loan', 'Old Reported', 'Balance is 0', 'Account closed') AS in_overdue
FROM clean_tradelines
JOIN account_context USING (row_seq)
JOIN base_emi USING (row_seq, lead_id)
JOIN (SELECT row_seq, final_emi FROM final_emi) USING (row_seq)
JOIN (SELECT row_seq, capped_emi FROM balance_caps) USING (row_seq)
JOIN (SELECT row_seq, tiered_emi FROM sanction_caps) USING (row_seq)
JOIN adjusted_emi USING (row_seq, lead_id)
