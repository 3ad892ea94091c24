-- Known leads' accounts with blanks filled and arrears waived.
SELECT row_seq, lead_id, coalesce(date_closed > DATE '1970-01-01', false) AS closed,
    coalesce(sanction_amount, 0) AS sanction, coalesce(current_balance, 0) AS balance,
    coalesce(installment_amount, 0) AS instalment, coalesce(no_of_installments, 0) AS reported_count,
    CASE
        WHEN $on_list(institution, waived) OR $on_list(loan_category, shg_group) THEN 0
        WHEN $on_list(institution, regional_waived) AND $on_list(state_name, special_state) THEN 0
        ELSE coalesce(past_due_amount, 0) + coalesce(writtenoff_amount, 0) END AS past_due,
    coalesce(date_opened, DATE '1970-01-01') AS opened,
    coalesce(date_reported, DATE '1970-01-01') AS reported,
    if($missing(term_frequency) OR term_frequency = '0', 'Monthly', term_frequency) AS frequency
FROM tradelines JOIN leads USING (lead_id)
