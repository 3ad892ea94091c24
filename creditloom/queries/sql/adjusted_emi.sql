-- Each account's settled obligation and final remark.
SELECT row_seq, lead_id, scaled, emi AS adjusted_emi, emi > 0 AS in_foir, final_remark
FROM (
    SELECT row_seq, lead_id, $on_list(institution, overreporter) AND tiered_emi >= 10000 AS scaled,
        CASE
            WHEN final_emi > 0 AND NOT home
                AND ($on_list(account_status, delinquent) OR account_status = 'Auctioned & Settled')
                THEN 0
            WHEN final_emi > 0 AND loan_category = 'Joint Account'
                AND $on_list(institution, joint_zero) THEN 0
            WHEN $on_list(institution, overreporter) AND tiered_emi >= 10000 THEN tiered_emi / 10
            ELSE tiered_emi END AS emi,
        CASE
            WHEN NOT home AND $on_list(account_status, delinquent) AND tiered_emi <> 0
                THEN 'Past Due/ Write-Off'
            WHEN group_loan AND tiered_emi <> 0 THEN 'SHG not considered'
            WHEN final_emi > 0 AND loan_category = 'Joint Account'
                AND $on_list(institution, joint_remark) THEN 'Joint/Duplicate Account'
            ELSE s.remark END AS final_remark
    FROM sanction_caps s
    JOIN final_emi USING (row_seq, lead_id)
    JOIN account_context USING (row_seq)
)
