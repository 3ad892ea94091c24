-- The consolidated history, with the rescored leads' new decisions in place of their old ones.
SELECT lead_id, decision, new_monthly_income, decided_on, scored_cb_date, false AS rescored
FROM consolidate_history
WHERE lead_id NOT IN (SELECT lead_id FROM rescore_queue WHERE outcome = 'scored')
UNION ALL
SELECT lead_id, decision, modelled_income, snapshot_date, cb_date, true
FROM rescore_queue JOIN last_applications USING (lead_id)
WHERE outcome = 'scored' AND snapshot_date = DATE '2026-10-07'
