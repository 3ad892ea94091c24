-- Each account's unadjusted obligation under the no-hit policy.
SELECT row_seq, lead_id, shg_emi,
    CASE
        WHEN closed OR ac_open = 'No' OR $on_list(account_status, no_hit_terminal)
            OR loan_category = 'Guarantor' OR balance <= 0 OR reported < DATE '2022-09-30'
            OR distant_relative THEN 0
        WHEN shg_emi IS NOT NULL THEN shg_emi
        WHEN mfi AND NOT home AND instalment = 0 THEN $pay(0.015::DOUBLE, months, sanction)
        WHEN mfi AND frequency = 'Weekly' THEN 4 * instalment
        WHEN mfi AND frequency = 'Bi-weekly' THEN 2 * instalment
        WHEN mfi AND frequency = 'Bimonthly' THEN instalment / 2
        WHEN mfi AND frequency IN ('Monthly', 'Others', 'On-Demand') THEN instalment
        WHEN loan_kind = 'Bullet' THEN principal * monthly_rate
        WHEN retail AND months > 0 AND (instalment IN (0, sanction) OR instalment > 0.2 * principal)
            THEN $pay(monthly_rate, months, principal)
        ELSE instalment END AS base_emi
FROM (
    SELECT *, if(sanction = 0, balance, sanction) AS whole,
        CASE WHEN whole < 100000 THEN whole WHEN whole < 1500000 THEN whole / 10 ELSE whole / 15 END
            AS part,
        CASE
            WHEN part > 80000 THEN 48 WHEN part > 50000 THEN 36
            WHEN part > 25000 THEN 24 WHEN part > 10000 THEN 12 ELSE 6 END AS part_months,
        CASE WHEN group_loan OR loan_category = 'SHG Individual' THEN if(
            instalment = 0 OR least(abs(instalment - sanction), abs(instalment - balance)) <= 100,
            $pay(0.015::DOUBLE, part_months, part), instalment / 10) END AS shg_emi
    FROM no_hit_tradelines JOIN account_context USING (row_seq) JOIN no_hit_terms USING (row_seq)
)
