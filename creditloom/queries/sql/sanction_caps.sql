-- Each obligation after caps by sanction.
SELECT row_seq, lead_id, if(bites AND sanction <> 0, cap, capped_emi) AS tiered_emi,
    if(bites AND NOT (sanction = 0 AND institution = 'Housing Loan'), 'Calculated EMI', remark)
        AS remark
FROM (
    SELECT *, factors[1 + (sanction >= 80000)::INT + (sanction > 200000)::INT] * sanction / 1000 AS cap,
        round(cap, 6) < round(capped_emi, 6) AS bites
    FROM clean_tradelines
    JOIN account_context USING (row_seq)
    JOIN account_scope USING (row_seq)
    JOIN balance_caps USING (row_seq, lead_id)
)
