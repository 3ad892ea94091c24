-- Accounts by remark and by the checks that they feed.
SELECT in_foir, exposure_part IS NOT NULL AS in_exposure, in_lenders, in_overdue, final_remark,
    count(*) AS n_accounts, sum(balance) AS total_balance
FROM scored_accounts
GROUP BY ALL
