-- What is wrong with each application at onboarding.
SELECT a.row_seq, a.snapshot_date, a.lead_id,
    CASE
        WHEN cb_date < a.snapshot_date - 45 THEN 'App CB expired'
        WHEN (t.coapp_cb_date BETWEEN a.snapshot_date - 60 AND DATE '2030-12-31') IS NOT TRUE
            THEN 'Co-app CB expired'
        WHEN $missing(a.mfi_credit_score)
            OR NOT $missing(cb_remarks) AND cb_remarks <> 'Consumer record not found' THEN 'CB Repull'
        WHEN $missing(a.cams_date) THEN 'CAMS not filled'
        ELSE '' END AS bureau_comment,
    contains(bureau_comment, 'CB') AS bureau_issue
FROM applications a JOIN typed_applications t USING (row_seq)
WHERE stage = 'CUSTOMER ON BOARDING CREATION'
