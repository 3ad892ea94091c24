-- One decision per lead under the no-hit policy.
SELECT lead_id, product, l.branch, decision, exposure, mfi_past_due, total_installment, monthly_income,
    total_installment / nullif(income, 0) AS foir, income AS modelled_income, shown_lenders,
    required_income
FROM no_hit_income_steps
JOIN no_hit_overrides USING (lead_id)
JOIN no_hit_lead_totals USING (lead_id)
JOIN no_hit_limits l USING (lead_id)
JOIN prepared_leads USING (lead_id)
WHERE step_no = 10
