-- Why an account carries no obligation.
SELECT row_seq, lead_id, distant_relative AS excluded_coapp,
    CASE
        WHEN closed THEN 'closed'
        WHEN ac_open = 'No' THEN 'not_open'
        WHEN $on_list(account_status, terminal) AND NOT (group_loan OR member_loan OR home)
            THEN 'terminal'
        WHEN loan_category = 'Guarantor' THEN 'guarantor'
        WHEN balance <= 0 AND NOT (group_loan OR member_loan) THEN 'no_balance'
        WHEN reported < DATE '2022-09-30' THEN 'stale'
        WHEN distant_relative THEN 'relation' END AS zero_reason
FROM clean_tradelines JOIN account_context USING (row_seq)
