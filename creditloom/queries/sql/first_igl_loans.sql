-- Each customer's first outstanding income-generating loan.
SELECT cust_id, row_seq, loan_product
FROM disbursements
WHERE cust_id IS NOT NULL AND in_portfolio AND loan_product LIKE '%IGL%'
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY row_seq) = 1
