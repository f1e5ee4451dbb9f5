SELECT affiliate, sum(COLUMNS('^n_'))::BIGINT FROM ({{division_measures}}) GROUP BY affiliate
