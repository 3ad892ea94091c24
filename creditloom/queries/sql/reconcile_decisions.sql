-- Leads per pair of stored and new label.
SELECT coalesce(h.decision, '(none)') AS stored_label, coalesce(u.decision, '(none)') AS new_label,
    count(*) AS n_leads, stored_label = new_label AS agrees
FROM last_history_rows h FULL JOIN underwrite u USING (lead_id)
GROUP BY 1, 2
