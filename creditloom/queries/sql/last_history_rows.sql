-- Each lead's last row in the decision history.
SELECT * FROM decision_history
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY row_seq DESC) = 1
