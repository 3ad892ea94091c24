-- What the rules need to know about each account of a known lead, besides its amounts.
SELECT row_seq, fresh, age, loan_cycle, state_name, coapp_relation, report_id, institution, cb_type,
    account_status, loan_category, ac_open, interest_rate, date_closed,
    cb_type IS NOT DISTINCT FROM 'CCR- MFI' AS mfi,
    coalesce(cb_type IN ('CCR- RETAIL', 'COAPP- RETAIL'), false) AS retail,
    $on_list(institution, home) AS home,
    $on_list(loan_category, shg_group) AS group_loan,
    $on_list(loan_category, shg_individual) AS member_loan,
    cb_type IS NOT DISTINCT FROM 'COAPP- RETAIL' AND $on_list(coapp_relation, excluded_relation)
        AS distant_relative,
    kind.text_value AS loan_kind, rate.number_value AS default_rate,
    tenure.number_value AS default_tenure,
    greatest(0, coalesce(CASE
        WHEN retail AND coalesce($number(interest_rate), 0) = 0 THEN rate.number_value
        ELSE $number(interest_rate) END, 0)) AS annual_rate
FROM tradelines
JOIN leads USING (lead_id)
JOIN prepared_leads USING (lead_id)
LEFT JOIN policy_terms kind ON kind.term = 'loan_kind' AND kind.term_key = institution
LEFT JOIN policy_terms rate ON rate.term = 'default_rate' AND rate.term_key = institution
LEFT JOIN policy_terms tenure ON tenure.term = 'default_tenure' AND tenure.term_key = institution
