-- Approvable leads with their appraisal, prior loan and route.
SELECT k.row_seq, lead_id, k.cust_id, decision, credit_score, mfi_outstanding, lender_count,
    $date(a.cams_date) AS cams_date, $number(a.household_income) AS household_income,
    $number(a.revised_installment) AS revised_installment, prior_income, disbursed_on,
    if($date(a.cams_date) = DATE '2026-10-07',
        if(kyc_ok, 'Passed', 'KYC/ Bank Issue'), 'CAMS Not Filled') AS route
FROM kyc_match k
JOIN last_history_rows USING (lead_id)
LEFT JOIN first_applications a USING (lead_id)
LEFT JOIN first_disbursements d ON d.cust_id = k.cust_id
WHERE $on_list(decision, approvable)
