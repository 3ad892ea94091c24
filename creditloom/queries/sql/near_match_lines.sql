-- Each unmatched line with its best candidate, by comparing it with every account of its lead.
SELECT row_seq, lead_id, account_seq, coalesce(unequal, 'no_candidate') AS differs_in
FROM (SELECT row_seq, lead_id FROM match_obligations WHERE match_status = 'unmatched')
LEFT JOIN (
    SELECT l.row_seq, a.row_seq AS account_seq,
        concat_ws('+', if(a.opened_key = l.opened_key, NULL, 'opened'),
            if(a.reported_key = l.reported_key, NULL, 'reported'),
            if(a.sanction_key = l.sanction_key, NULL, 'sanction'),
            if(a.balance_key = l.balance_key, NULL, 'balance')) AS misses,
        if(misses = '', 'report_id', misses) AS unequal
    FROM appraisal_keys l
    JOIN account_keys a ON a.lead_id = l.lead_id AND a.line_source IS NOT DISTINCT FROM l.line_source
    WHERE NOT contains(misses, '+')
) USING (row_seq)
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY misses = '' DESC, account_seq) = 1
