-- Each obligation after the no-hit policy's duplicate test, exclusions, caps and scaling.
WITH ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY lead_id, sanction, opened, round(lowered_emi, 6) ORDER BY row_seq
        ) AS duplicate_rank,
        $figure(institution, no_hit_balance_cap) * balance AS own_cap,
        $figure(institution, balance_cap) * balance AS standard_cap
    FROM no_hit_tradelines
    JOIN account_context USING (row_seq)
    JOIN account_scope USING (row_seq)
    JOIN no_hit_benchmark_emi USING (row_seq, lead_id)
    JOIN no_hit_final_emi USING (row_seq, lead_id)
), capped AS (
    SELECT *, if(duplicate_rank > 1, 'Joint/Duplicate Account', out_of_scope_as) AS excluded_as,
        CASE WHEN final_emi <= 0 THEN final_emi WHEN excluded_as IS NOT NULL THEN 0
            WHEN round(own_cap, 6) < round(final_emi, 6) THEN own_cap ELSE final_emi END AS capped_emi,
        CASE WHEN final_emi <= 0 THEN remark WHEN excluded_as IS NOT NULL THEN excluded_as
            WHEN round(standard_cap, 6) < round(final_emi, 6) THEN 'Calculated EMI'
            ELSE remark END AS capped_remark,
        CASE WHEN institution NOT LIKE 'Business Loan%' THEN
            factors[1 + (sanction >= 80000)::INT + (sanction > 200000)::INT] * sanction / 1000 END
            AS cap
    FROM ranked
), tiered AS (
    SELECT *, round(cap, 6) < round(capped_emi, 6) AS bites,
        if(bites AND sanction <> 0, cap, capped_emi) AS tiered_emi,
        NOT home AND $on_list(account_status, no_hit_delinquent) AS delinquent,
        final_emi > 0 AND loan_category = 'Joint Account' AS joint
    FROM capped
), adjusted AS (
    SELECT *,
        CASE
            WHEN final_emi > 0 AND (delinquent OR NOT home AND account_status = 'Auctioned & Settled')
                THEN 0
            WHEN joint AND $on_list(institution, no_hit_joint_zero) THEN 0
            WHEN $on_list(institution, no_hit_overreporter) AND tiered_emi >= 10000
                THEN tiered_emi / 10
            ELSE tiered_emi END AS emi
    FROM tiered
)
SELECT row_seq, lead_id, duplicate_rank, capped_emi, tiered_emi, emi AS adjusted_emi,
    emi > 0 AS in_foir,
    CASE
        WHEN delinquent AND tiered_emi <> 0 THEN 'Past Due/ Write-Off'
        WHEN group_loan AND tiered_emi <> 0 THEN '-'
        WHEN joint AND $on_list(institution, joint_remark) THEN 'Joint/Duplicate Account'
        WHEN bites AND NOT (sanction = 0 AND institution = 'Housing Loan') THEN 'Calculated EMI'
        ELSE capped_remark END AS final_remark
FROM adjusted
