-- Leads per first and per final label.
SELECT 'first' AS basis, first_label AS decision, count(*) AS n_leads FROM first_decision GROUP BY 2
UNION ALL
SELECT 'final', decision, count(*) FROM underwrite GROUP BY 2
