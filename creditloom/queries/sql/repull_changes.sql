-- The old and the new accounts of each re-pulled lead, paired in order among those that look alike.
WITH numbered AS (
    SELECT *, coalesce(past_due_amount, 0) + coalesce(writtenoff_amount, 0) AS arrears,
        row_number() OVER (
            PARTITION BY is_new, lead_id, institution, sanction_amount, date_opened ORDER BY row_seq) AS place
    FROM (SELECT *, false AS is_new FROM tradelines UNION ALL BY NAME SELECT *, true AS is_new FROM next_tradelines)
    WHERE lead_id IN (SELECT lead_id FROM leads INTERSECT SELECT lead_id FROM next_leads)
), paired AS (
    SELECT o.row_seq AS old_seq, n.row_seq AS new_seq, o.date_closed AS old_closed, n.date_closed AS new_closed,
        coalesce(n.lead_id, o.lead_id) AS lead_id, coalesce(n.institution, o.institution) AS institution,
        round(coalesce(n.current_balance, 0) - coalesce(o.current_balance, 0), 6) AS balance_change,
        round(coalesce(n.arrears, 0) - coalesce(o.arrears, 0), 6) AS arrears_change
    FROM (SELECT * FROM numbered WHERE NOT is_new) o
    FULL JOIN (SELECT * FROM numbered WHERE is_new) n
        ON o.lead_id = n.lead_id AND o.place = n.place AND o.institution IS NOT DISTINCT FROM n.institution
        AND o.sanction_amount IS NOT DISTINCT FROM n.sanction_amount
        AND o.date_opened IS NOT DISTINCT FROM n.date_opened
)
SELECT CASE
        WHEN old_seq IS NULL THEN 'added'
        WHEN new_seq IS NULL THEN 'dropped'
        WHEN old_closed IS NULL AND new_closed IS NOT NULL THEN 'closed'
        WHEN old_closed IS NOT NULL AND new_closed IS NULL THEN 'reopened'
        WHEN balance_change <> 0 OR arrears_change <> 0 THEN 'changed'
        ELSE 'unchanged' END AS change_kind,
    coalesce(new_seq, old_seq) AS row_seq, old_seq, lead_id, institution, balance_change, arrears_change
FROM paired
