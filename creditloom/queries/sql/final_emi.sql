-- Each obligation once ended loans are dropped, with its remark.
SELECT row_seq, lead_id, repaid, emi AS final_emi,
    CASE
        WHEN closed THEN if(date_closed < opened, 'Closed acc/incorrect data', 'Closed Account')
        WHEN emi > 0 AND loan_kind = 'Bullet' THEN 'Bullet payment calculation'
        WHEN emi > 0 AND instalment = 0 THEN 'Calculated EMI'
        WHEN emi > 0 THEN '-'
        WHEN ac_open = 'No' OR account_status = 'Closed Account' THEN 'Account not Open'
        WHEN loan_category = 'Guarantor' THEN 'Guarantor'
        WHEN mfi AND NOT home AND year(opened) < 2022 THEN 'Old Loan'
        WHEN $on_list(account_status, terminal) THEN account_status
        WHEN balance <= 0 THEN 'Balance is 0'
        WHEN reported < DATE '2022-09-30' THEN 'Old Reported'
        WHEN distant_relative THEN 'Co-App is ' || coapp_relation
        WHEN emi = 0 AND $on_list(account_status, severe) THEN '180+ Past Due'
        WHEN emi = 0 AND repaid THEN 'Account closed'
        ELSE 'No Remarks Found' END AS remark
FROM (
    SELECT *, round(balance - base_emi * (DATE '2026-10-07' - reported) / 30, 6) <= 0 AS repaid,
        if(NOT home AND (repaid OR retail AND $on_list(account_status, severe)), 0, base_emi) AS emi
    FROM clean_tradelines
    JOIN account_context USING (row_seq)
    JOIN base_emi USING (row_seq, lead_id)
)
