WITH figures AS {executive_kpis}
SELECT 'top_sectors' AS panel, place, sector AS label, total_funded AS value FROM {top_sectors}
UNION ALL SELECT 'top_countries', place, country, total_funded FROM {top_countries}
UNION ALL SELECT 'total_funded', 1, NULL, total_funded FROM figures
UNION ALL SELECT 'avg_funding_rate', 1, NULL, avg_funding_rate FROM figures
UNION ALL SELECT 'total_entrepreneurs', 1, NULL, total_entrepreneurs FROM figures
