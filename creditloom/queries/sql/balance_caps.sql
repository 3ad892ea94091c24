-- Each obligation after exclusions and caps by balance.
SELECT row_seq, lead_id,
    CASE WHEN final_emi <= 0 THEN final_emi WHEN excluded_as IS NOT NULL THEN 0
        WHEN round(cap, 6) < round(final_emi, 6) THEN cap ELSE final_emi END AS capped_emi,
    CASE WHEN final_emi <= 0 THEN remark WHEN excluded_as IS NOT NULL THEN excluded_as
        WHEN round(cap, 6) < round(final_emi, 6) THEN 'Calculated EMI' ELSE remark END AS remark
FROM (
    SELECT *, $figure(institution, balance_cap) * balance AS cap,
        if(duplicate_rank > 1, 'Joint/Duplicate Account', out_of_scope_as) AS excluded_as
    FROM clean_tradelines
    JOIN account_context USING (row_seq)
    JOIN account_scope USING (row_seq)
    JOIN final_emi USING (row_seq, lead_id)
)
