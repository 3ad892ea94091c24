-- Each current application's details against the customer's earlier record.
SELECT c.row_seq, c.lead_id, c.cust_id, p.row_seq AS reference_seq,
    NOT $missing(c.voter_id) AND c.voter_id IS NOT DISTINCT FROM p.voter_id AS voter_ok,
    NOT $missing(c.national_id) AND c.national_id IS NOT DISTINCT FROM p.national_id AS national_ok,
    NOT $missing(c.bank_code) AND c.bank_code IS NOT DISTINCT FROM p.bank_code AS bank_ok,
    NOT $missing(c.account_no) AND c.account_no IS NOT DISTINCT FROM p.account_no AS account_ok,
    voter_ok AND national_ok AND bank_ok AND account_ok AS kyc_ok
FROM demographics c
LEFT JOIN (
    SELECT * FROM demographics
    WHERE account_status IS DISTINCT FROM ' '
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY account_status NULLS LAST, row_seq) = 1
) p ON p.cust_id = c.cust_id
WHERE c.account_status = ' '
