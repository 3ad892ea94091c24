-- The new and the previous decision of each queued lead.
SELECT lead_id, CASE WHEN fresh THEN 'scored' WHEN NOT fresh THEN 'stale' ELSE 'unknown' END AS outcome,
    u.decision, modelled_income, h.decision AS previous_decision,
    coalesce(u.decision <> h.decision, false) AS changed
FROM (SELECT DISTINCT lead_id FROM route_leads WHERE route = 'Model Run')
LEFT JOIN prepared_leads USING (lead_id)
LEFT JOIN underwrite u USING (lead_id)
LEFT JOIN last_history_rows h USING (lead_id)
