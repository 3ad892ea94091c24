-- Each lead's freshness, product, branch, age, income and override listing.
SELECT lead_id,
    coalesce(ccr_date >= DATE '2026-10-07' - 30 AND retail_date >= DATE '2026-10-07' - 60, false)
        AS fresh,
    coalesce(ccr_date > DATE '2026-10-07' - 15 AND retail_date > DATE '2026-10-07' - 45, false)
        AS fresh_no_hit,
    CASE
        WHEN loan_cycle = 'CROSS SELL' THEN 'CTL'
        WHEN regexp_full_match(loan_cycle, 'IGL ([3-9]|10)') THEN 'IGL 2'
        WHEN loan_cycle = 'MTL' AND l.cust_id IN (
            SELECT cust_id FROM disbursements WHERE in_portfolio AND $on_list(loan_product, renewal)
        ) THEN 'MTL R'
        ELSE loan_cycle END AS product,
    upper(branch_name[1]) || lower(branch_name[2:]) AS branch,
    floor((DATE '2026-10-07' - dob) / 365)::INT AS age,
    CASE WHEN d.cust_id IS NULL THEN 25000 ELSE prior_income END AS monthly_income,
    coalesce(l.cust_id IN (SELECT cust_id FROM lead_lists WHERE list_name = 'override'), false)
        AS listed
FROM leads l
LEFT JOIN first_disbursements d ON l.cust_id = d.cust_id
