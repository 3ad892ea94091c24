-- Appraisal lines with their match keys.
WITH texts AS (
    SELECT row_seq, 'opened' AS field, date_opened AS written FROM appraisal_lines
    UNION ALL SELECT row_seq, 'reported', date_reported FROM appraisal_lines
), sized AS (
    SELECT *, $number(written) AS amount,
        median(abs($number(written))) OVER (PARTITION BY field) AS typical
    FROM texts
), counted AS (
    SELECT *, CASE
        WHEN typical > 1e15 THEN floor(amount / 864e11) WHEN typical > 1e12 THEN floor(amount / 864e8)
        WHEN typical > 1e9 THEN floor(amount / 864e5) WHEN typical > 1e6 THEN floor(amount / 864e2)
        ELSE floor(amount) - 25569 END AS unix_day
    FROM sized
), dated AS (
    SELECT row_seq, field, CASE
        WHEN amount IS NULL THEN $date(written)
        WHEN abs(unix_day) < 200000 THEN DATE '1970-01-01' + unix_day::INT END AS found,
        if(year(found) BETWEEN 2000 AND 2261, found::VARCHAR, '0') AS date_key
    FROM counted
)
SELECT l.row_seq, lead_id, $trimmed(line_source) AS line_source,
    o.date_key AS opened_key, r.date_key AS reported_key,
    round_even(sanction_amount, 0) AS sanction_key, round_even(current_balance, 0) AS balance_key
FROM appraisal_lines l
JOIN dated o ON o.row_seq = l.row_seq AND o.field = 'opened'
JOIN dated r ON r.row_seq = l.row_seq AND r.field = 'reported'
