-- Each lead's label and income after every step of the no-hit ladder, fired or not.
WITH RECURSIVE climb(lead_id, step_no, fired, decision, n, m, q, product) AS (
    SELECT lead_id, 0, true, override_label, first_income, monthly_income, required_income, product
    FROM no_hit_overrides
    JOIN no_hit_first_decision USING (lead_id)
    JOIN prepared_leads USING (lead_id)
    UNION ALL
    SELECT lead_id, step_no + 1, moved IS NOT NULL,
        CASE
            WHEN moved IS NOT NULL AND code = 'O' THEN 'Approve After IC- OD'
            WHEN moved IS NOT NULL AND code IN ('A', 'F') THEN 'Approve After Income Reassessment'
            ELSE decision END,
        coalesce(moved, n), m, q, product
    FROM (
        SELECT *,
            CASE decision
                WHEN 'Approve' THEN 'A' WHEN 'Approve After Income Reassessment' THEN 'R'
                WHEN 'Approve- OD' THEN 'O' WHEN 'Approve After IC- OD' THEN 'IO'
                WHEN 'Approve After IC- MT' THEN 'IM' WHEN 'FOIR' THEN 'F' END AS code,
            CASE WHEN code <> 'F' OR code = 'F' AND step_no = 0 THEN CASE step_no + 1
                WHEN 1 THEN if(q <= 25000 AND m <= 25000 AND n > 25000, q, NULL)
                WHEN 2 THEN if(code = 'IM' AND q >= 25001 AND q <= 75000 AND n > 25000, q, NULL)
                WHEN 3 THEN if(code IN ('A', 'R', 'O') AND n < 13000, 13000, NULL)
                WHEN 4 THEN if(n >= 13001 AND n <= 23500, n + 1000, NULL)
                WHEN 5 THEN if(n >= 24501 AND n <= 24999, 25000, NULL)
                WHEN 6 THEN if(code <> 'IO' AND n >= 25001 AND n <= 25999, 26000, NULL)
                WHEN 7 THEN if(n >= 26001 AND n <= 74000, n + 1000, NULL)
                WHEN 8 THEN if(code IN ('A', 'R', 'IM') AND n < 13000, 13000, NULL)
                WHEN 9 THEN if(code IN ('A', 'R', 'IM') AND n > 25000 AND n < 27000, 27000, NULL)
                WHEN 10 THEN if(n < m AND q < m AND coalesce(product, '') <> 'IGL 1', m, NULL)
            END END AS moved
        FROM climb WHERE step_no < 10
    )
)
SELECT lead_id, step_no, fired, decision, n AS income FROM climb
