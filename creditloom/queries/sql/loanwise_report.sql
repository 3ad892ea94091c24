-- The loan-by-loan sheet for field staff.
SELECT row_seq, lead_id, cust_id, customer_name, a.state_name, branch_name, a.loan_cycle, institution,
    opened, sanction, balance, adjusted_emi AS emi, if(in_foir, 'Yes', 'No') AS include_in_foir,
    if(final_remark = 'SHG not considered', '-', final_remark) AS remarks,
    report_id, cb_type, reported, duplicate_rank
FROM scored_accounts LEFT JOIN first_applications a USING (lead_id)
