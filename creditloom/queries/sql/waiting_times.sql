-- How long applications wait, by branch, stage and problem.
SELECT branch_name, stage, bureau_comment, count(*) AS n_spells,
    count(*) FILTER (ended_by = 'open') AS still_waiting,
    count(*) FILTER (ended_by = 'changed') AS moved_on,
    avg(n_days) FILTER (ended_by = 'changed') AS mean_days_to_move_on,
    max(n_days) FILTER (ended_by = 'open') AS longest_wait
FROM application_timeline
GROUP BY ALL
