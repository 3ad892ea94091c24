-- Each customer's first loan.
SELECT cust_id, total_monthly_income AS prior_income, disbursement_date AS disbursed_on
FROM disbursements
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY row_seq) = 1
