-- Each account's unadjusted obligation under the standard policy.
SELECT row_seq, lead_id,
    CASE
        WHEN zero_reason IS NOT NULL THEN 0
        WHEN group_loan AND (instalment = 0
            OR least(abs(instalment - sanction), abs(instalment - balance)) <= 100)
            THEN $pay(0.015::DOUBLE, shg_months, shg_amount)
        WHEN group_loan THEN instalment / 10
        WHEN member_loan THEN $pay(0.015::DOUBLE, shg_months, shg_amount)
        WHEN $on_list(institution, tenth_bank) AND instalment > 10000 THEN instalment / 10
        WHEN mfi AND instalment = 0 THEN $pay(23.5 / 1200, months, sanction)
        WHEN mfi AND frequency = 'Weekly' THEN 4 * instalment
        WHEN mfi AND frequency = 'Bi-weekly' THEN 2 * instalment
        WHEN mfi AND frequency = 'Bimonthly' THEN instalment / 2
        WHEN mfi AND frequency IN ('Monthly', 'Others', 'On-Demand') THEN instalment
        WHEN loan_kind = 'Bullet' THEN principal * monthly_rate
        WHEN retail AND (instalment IN (0, sanction) OR instalment > 0.2 * principal) THEN least(
            $pay(monthly_rate, months, principal), $pay(monthly_rate, age_months, principal))
        ELSE instalment END AS base_emi
FROM (
    SELECT *,
        CASE
            WHEN group_loan AND principal >= 1500000 THEN principal / 15
            WHEN group_loan THEN principal / 10
            WHEN balance = 0 THEN sanction
            ELSE balance END AS shg_amount,
        CASE
            WHEN shg_amount > 80000 THEN 42 WHEN shg_amount > 50000 THEN 30
            WHEN shg_amount > 25000 THEN 18 WHEN shg_amount > 10000 THEN 12 ELSE 6 END AS shg_months
    FROM clean_tradelines
    JOIN account_context USING (row_seq)
    JOIN tradeline_terms USING (row_seq)
    JOIN account_screen USING (row_seq, lead_id)
)
