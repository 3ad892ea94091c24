-- Each lead after overrides and the regional exception.
SELECT lead_id, total_installment, required_income,
    CASE
        WHEN rejected AND listed THEN 'Approve- OD'
        WHEN (rejected OR first_label = 'FOIR') AND $on_list(state_name, special_state)
            AND product = 'IGL 1' AND required_income <= 75000 THEN 'Approve After IC- MT'
        ELSE first_label END AS override_label
FROM (
    SELECT *, if(accounts = 0, 0, adjusted_total + 3000) AS total_installment,
        least($half_even(total_installment / 0.48, 100), if(total_installment < 36500, 75000, NULL))
            AS required_income,
        regexp_matches(first_label, 'Reject|Lenders|Outstanding') AS rejected
    FROM no_hit_first_decision
    JOIN no_hit_lead_totals USING (lead_id)
    JOIN prepared_leads USING (lead_id)
    JOIN leads USING (lead_id)
)
