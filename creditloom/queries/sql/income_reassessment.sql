-- Each fresh lead after overrides, with the income it would need.
SELECT lead_id,
    if(listed AND first_label IN (
        'Overdue&WriteOff', 'More than 3 Lenders', 'High Outstanding', 'Poor Credit Score'),
        'Approve- OD', first_label) AS override_label,
    if(accounts = 0, 0, adjusted_total + 3000) AS total_installment,
    least($half_even(total_installment / 0.48, 100), if(total_installment < 36500, 75000, NULL))
        AS required_income,
    greatest(coalesce(monthly_income, 0),
        if(total_installment < 12500 AND coalesce(monthly_income, 0) <= 25000,
            least(required_income, 25000), required_income)) AS modelled_income,
    if(modelled_income = 0, 0, total_installment / modelled_income) AS foir,
    CASE
        WHEN override_label = 'FOIR' AND foir <= 0.5 THEN 'Approve After Income Reassessment'
        WHEN override_label = 'Approve- OD' AND modelled_income > monthly_income
            THEN 'Approve After IC- OD'
        ELSE override_label END AS reassessed_label
FROM first_decision JOIN prepared_leads USING (lead_id) JOIN lead_totals USING (lead_id)
