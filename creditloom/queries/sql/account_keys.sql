-- Fresh leads' accounts with keys written like those of appraisal lines.
SELECT row_seq, lead_id,
    CASE cb_type WHEN 'CCR- MFI' THEN 'CCIR(Microfinance)' WHEN 'CCR- RETAIL' THEN 'CCIR(Retail)'
        WHEN 'COAPP- RETAIL' THEN 'Retail(CoApplicant)' ELSE $trimmed(cb_type) END AS line_source,
    if(year(opened) BETWEEN 2000 AND 2261, opened::VARCHAR, '0') AS opened_key,
    if(year(reported) BETWEEN 2000 AND 2261, reported::VARCHAR, '0') AS reported_key,
    round_even(sanction, 0) AS sanction_key, round_even(balance, 0) AS balance_key
FROM clean_tradelines JOIN account_context USING (row_seq)
