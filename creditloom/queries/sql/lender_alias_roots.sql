-- Where each lender name's aliases end.
WITH RECURSIVE reported AS (
    SELECT $trimmed(institution) AS lender_name, count(*) AS n_accounts
    FROM tradelines WHERE cb_type = 'CCR- MFI' AND institution IS NOT NULL GROUP BY 1
), links AS (
    SELECT term_key AS here, text_value AS there
    FROM policy_terms WHERE term = 'alias_to' AND term_key <> text_value
), walk(lender_name, visited) AS (
    SELECT lender_name, [lender_name] FROM reported
    UNION ALL
    SELECT lender_name, visited || [there]
    FROM walk JOIN links ON here = visited[-1] WHERE NOT list_contains(visited, there)
)
SELECT lender_name,
    if(there IS NULL, visited[-1], list_min(visited[list_position(visited, there):])) AS root_name,
    list_position(visited, root_name) - 1 AS hops, there IS NOT NULL AS looped, n_accounts
FROM (SELECT lender_name, arg_max(visited, len(visited)) AS visited FROM walk GROUP BY 1)
JOIN reported USING (lender_name)
LEFT JOIN links ON here = visited[-1]
