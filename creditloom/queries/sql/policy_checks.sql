-- Each fresh lead's affordability and four checks.
SELECT lead_id, income_missing, first_foir,
    if(first_foir > 0.5, $half_even(total / 0.49, 10), monthly_income) AS first_income,
    exposure_limit, coalesce(exposure <= exposure_limit, false) AS exposure_ok,
    coalesce(mfi_past_due <= $figure(product, overdue_limit), true) AS overdue_ok,
    lenders <= 3 AS lenders_ok, first_foir <= 0.5 AS foir_ok
FROM (
    SELECT *, final_total + coalesce(number_value, 0) AS total,
        coalesce(monthly_income = 0, true) AS income_missing,
        if(income_missing, 0, round(round(100 * total / monthly_income, 9)) / 100) AS first_foir,
        coalesce(stored_limit, if(tier = 'good', good_limit, bad_limit)) AS exposure_limit
    FROM prepared_leads
    JOIN lead_totals USING (lead_id)
    JOIN lead_exposure USING (lead_id)
    JOIN lead_lenders USING (lead_id)
    JOIN stored_limits USING (lead_id)
    LEFT JOIN limit_upsert USING (branch_key, product_key)
    LEFT JOIN policy_terms ON term = 'proposed_emi' AND term_key = product
)
