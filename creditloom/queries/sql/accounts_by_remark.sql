-- Accounts per final remark.
SELECT final_remark, count(*) AS n_accounts FROM adjusted_emi GROUP BY 1
