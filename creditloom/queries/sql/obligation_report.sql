-- Every account's obligation stage by stage, numbered.
SELECT row_number() OVER (ORDER BY row_seq) AS serial_no, row_seq, lead_id, institution, cb_type,
    past_due, balance, sanction, duplicate_rank, base_emi, final_emi, capped_emi, tiered_emi,
    adjusted_emi, final_remark
FROM scored_accounts
