SELECT status AS loan_status, count(*) AS loans
FROM {live_loans}
WHERE status NOT IN ('funded', 'fundraising', 'in_repayment', 'defaulted', 'refunded', 'expired')
GROUP BY status
