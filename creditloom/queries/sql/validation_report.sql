-- Every lead's checks and decisions, numbered.
SELECT row_number() OVER (ORDER BY lead_id) AS serial_no, lead_id, first_label,
    decision AS final_decision,
    coalesce(nullif(concat_ws(', ', if(exposure_ok, NULL, 'O/s'), if(overdue_ok, NULL, 'Overdue'),
        if(lenders_ok, NULL, 'Lender'), if(foir_ok, NULL, 'FOIR')), ''), 'None') AS failed_checks,
    exposure, exposure_limit, u.mfi_past_due, base_total, final_total, lenders, first_foir,
    first_income
FROM underwrite u
JOIN first_decision USING (lead_id)
JOIN policy_checks USING (lead_id)
JOIN lead_totals USING (lead_id)
