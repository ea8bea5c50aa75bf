SELECT id,
       CASE WHEN t.id IS NULL THEN 'missing_in_target' WHEN s.id IS NULL THEN 'missing_in_source'
            ELSE 'different' END AS problem,
       nullif(concat_ws(',',
           if(s.name <> t.name, 'name', NULL), if(s.status <> t.status, 'status', NULL),
           if(s.funded_amount::DECIMAL(15, 2) <> t.funded_amount::DECIMAL(15, 2), 'funded_amount', NULL),
           if(s.loan_amount::DECIMAL(15, 2) <> t.loan_amount::DECIMAL(15, 2), 'loan_amount', NULL),
           if(s.activity <> t.activity, 'activity', NULL), if(s.sector <> t.sector, 'sector', NULL),
           if(s.country <> t.country, 'country', NULL), if(s.town <> t.town, 'town', NULL),
           if(s.posted_date <> t.posted_date, 'posted_date', NULL)), '') AS differing_columns
FROM {landed_source} s FULL JOIN {live_loans} t USING (id)
WHERE problem <> 'different' OR differing_columns IS NOT NULL
