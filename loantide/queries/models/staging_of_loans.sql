-- The staged rows, with their version, of a relation named loans that the surrounding statement defines.
SELECT id AS loan_id, name AS entrepreneur_name, status AS loan_status, funded_amount, loan_amount,
       loan_amount - funded_amount AS amount_remaining, activity, sector, country, town, posted_date, _version
FROM loans
