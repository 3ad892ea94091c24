-- Borrowers and obligations per institution.
SELECT coalesce(institution, '(none)') AS institution, count(DISTINCT lead_id) AS n_leads,
    sum(base_emi) AS total_base_emi, sum(adjusted_emi) AS total_adjusted_emi
FROM scored_accounts
GROUP BY 1
