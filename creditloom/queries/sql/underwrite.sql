-- One explained decision per fresh lead under the standard policy.
SELECT lead_id, product, cust_id, state_name, branch, credit_score,
    CASE
        WHEN gated_label NOT IN ('Approve', 'Approve After Income Reassessment', 'Overdue&WriteOff',
            'Poor Credit Score', 'More than 3 Lenders') THEN gated_label
        WHEN lenders >= 3 AND modelled_income <= 25000 THEN 'More than 2 Lenders'
        WHEN lenders >= 4 THEN 'More than 3 Lenders'
        ELSE gated_label END AS decision,
    exposure, mfi_past_due, total_installment, monthly_income, foir, modelled_income, lenders,
    required_income,
    CASE
        WHEN lenders < 3 OR modelled_income > 25000 THEN first_reasons
        WHEN first_reasons LIKE '%More than 3 Lenders%' THEN replace(first_reasons, 'than 3', 'than 2')
        WHEN first_reasons = '' THEN 'More than 2 Lenders'
        ELSE first_reasons || ' & More than 2 Lenders' END AS reasons
FROM income_reassessment
JOIN income_gates USING (lead_id)
JOIN first_decision USING (lead_id)
JOIN lead_totals USING (lead_id)
JOIN lead_exposure USING (lead_id)
JOIN lead_lenders USING (lead_id)
JOIN prepared_leads USING (lead_id)
JOIN leads USING (lead_id)
