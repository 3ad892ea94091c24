-- The applications that fail the identity check.
SELECT row_seq, lead_id, cust_id, reference_seq,
    if(reference_seq IS NULL, 'no_history', concat_ws(',',
        if(voter_ok, NULL, 'voter_id'), if(national_ok, NULL, 'national_id'),
        if(bank_ok, NULL, 'bank_code'), if(account_ok, NULL, 'account_no'))) AS mismatches
FROM kyc_match
WHERE NOT kyc_ok
