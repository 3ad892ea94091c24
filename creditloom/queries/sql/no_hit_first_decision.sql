-- Each lead's checks and first decision under the no-hit policy.
WITH ratios AS (
    SELECT lead_id, product, credit_score, monthly_income, exposure, exposure_limit, mfi_past_due,
        lenders, final_total + coalesce(number_value, 0) AS total,
        if(monthly_income <> 0, round(round(100 * total / monthly_income, 9)) / 100, 0) AS first_foir,
        if($on_list(state_name, four_lender_state), 4, 3) AS allowed
    FROM leads
    JOIN prepared_leads USING (lead_id)
    JOIN no_hit_lead_totals USING (lead_id)
    JOIN no_hit_limits USING (lead_id)
    LEFT JOIN policy_terms ON term = 'proposed_emi' AND term_key = product
), flags AS (
    SELECT *, if(first_foir > 0.5, $half_even(total / 0.49, 10), monthly_income) AS first_income,
        coalesce(exposure <= exposure_limit, false) AS exposure_ok,
        coalesce(mfi_past_due <= $figure(product, overdue_limit), true) AS overdue_ok,
        lenders <= allowed AS lenders_ok, first_foir <= 0.5 AS foir_ok
    FROM ratios
)
SELECT lead_id, first_foir, first_income, exposure_ok, overdue_ok, lenders_ok, foir_ok,
    CASE
        WHEN NOT overdue_ok OR credit_score >= 300 AND credit_score < 650
            THEN if(overdue_ok, 'Poor Credit Score', 'Overdue&WriteOff')
                || if(exposure_ok AND lenders_ok, ' - Approve', ' - Reject')
        WHEN NOT lenders_ok THEN 'More than ' || allowed || ' Lenders'
        WHEN NOT exposure_ok THEN 'High Outstanding'
        WHEN NOT foir_ok THEN if(first_income <= 25000, 'Approve After Income Reassessment', 'FOIR')
        ELSE 'Approve' END AS first_label
FROM flags
