-- The winning row of the policy sheet for each branch and product.
SELECT upper($trimmed(branch)) AS branch_key, upper($trimmed(product)) AS product_key,
    good_limit, bad_limit, sheet
FROM policy_sheet
WHERE branch IS NOT NULL AND product IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY branch_key, product_key ORDER BY sheet = 'supplement' DESC, row_seq DESC) = 1
