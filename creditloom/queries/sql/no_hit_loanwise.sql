-- The no-hit loan sheet, with ended accounts zeroed and co-applicants' loans flagged.
SELECT row_seq, lead_id, if(wiped, 0, sanction) AS sanction, if(wiped, 0, balance) AS balance,
    if(wiped, 0, past_due) AS past_due, if(home, instalment, final_emi) AS final_emi,
    adjusted_emi, final_remark,
    CASE WHEN cb_type = 'COAPP- RETAIL' AND adjusted_emi > 0 AND loan_cycle = 'IGL 1' THEN
        if(coapp_relation = 'Husband', if(own_total <= 12500, 'NH', ''), 'Coapp other than husband')
        ELSE '' END AS no_hit_flag
FROM (
    SELECT *, closed OR NOT home AND $on_list(account_status, no_hit_wiped) AS wiped,
        round(sum(adjusted_emi) FILTER (cb_type IS DISTINCT FROM 'COAPP- RETAIL')
            OVER (PARTITION BY lead_id), 6) AS own_total
    FROM no_hit_tradelines
    JOIN account_context USING (row_seq)
    JOIN no_hit_final_emi USING (row_seq, lead_id)
    JOIN no_hit_adjusted_emi USING (row_seq, lead_id)
)
