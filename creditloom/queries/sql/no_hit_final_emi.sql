-- Each obligation after run-off and the business-loan cap, with its remark.
WITH totalled AS (
    SELECT *, round(sum(lowered_emi) OVER (PARTITION BY lead_id), 6) AS lead_emi,
        round(balance - lowered_emi * (DATE '2026-10-07' - reported) / 30, 6) <= 0 AS repaid,
        lower($trimmed(institution)) AS loan_type
    FROM no_hit_tradelines
    JOIN account_context USING (row_seq)
    JOIN no_hit_benchmark_emi USING (row_seq, lead_id)
), amounts AS (
    SELECT *,
        CASE
            WHEN NOT home AND lead_emi >= 10000
                AND (repaid OR retail AND $on_list(account_status, severe)) THEN 0
            WHEN lowered_emi > 0 AND $on_list(loan_type, business)
                THEN least(lowered_emi, $pay(10 / 1200, 120, balance))
            ELSE lowered_emi END AS emi
    FROM totalled
)
SELECT row_seq, lead_id, lead_emi, repaid, emi AS final_emi,
    CASE
        WHEN closed THEN if(date_closed < opened, 'Closed Account/Incorrect', 'Closed Account')
        WHEN emi > 0 AND loan_kind = 'Bullet' THEN 'Bullet payment calculation'
        WHEN emi > 0 AND instalment = 0 THEN 'Calculated EMI'
        WHEN emi > 0 THEN '-'
        WHEN ac_open = 'No' OR account_status = 'Closed Account' THEN 'Account not Open'
        WHEN loan_category = 'Guarantor' THEN 'Guarantor'
        WHEN $on_list(account_status, no_hit_named) THEN account_status
        WHEN balance <= 0 THEN 'Balance is 0'
        WHEN reported < DATE '2022-09-30' THEN 'Old Reported'
        WHEN distant_relative THEN 'Co-App is ' || coapp_relation
        WHEN emi = 0 AND $on_list(account_status, severe) THEN '180+ Past Due'
        WHEN emi = 0 AND repaid THEN 'Account closed'
        ELSE 'No Remarks Found' END AS remark
FROM amounts
