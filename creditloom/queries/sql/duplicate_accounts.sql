-- The open accounts that are listed more than once.
SELECT min(row_seq) AS first_seq, lead_id, coalesce(institution, '(none)') AS institution,
    coalesce(sanction_amount, 0) AS sanction, coalesce(date_opened, DATE '1970-01-01') AS opened,
    count(*) AS n_rows, count(DISTINCT cb_type) AS n_sources,
    list_sum(list(coalesce(current_balance, 0) ORDER BY row_seq)[2:]) AS repeated_balance
FROM tradelines
WHERE date_closed IS NULL
GROUP BY 2, 3, 4, 5
HAVING count(*) > 1
