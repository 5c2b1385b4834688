-- Symbols listed more than once in the current seed or within one past seed run.
SELECT 'companies' AS source, CAST(NULL AS TIMESTAMP) AS run_at, symbol, count(*) AS n_lines,
       count(DISTINCT (symbol, company_name, sector, industry, market_cap_tier)) AS n_distinct
FROM companies GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'company_seed_runs', run_at, symbol, count(*),
       count(DISTINCT (symbol, company_name, sector, industry, market_cap_tier))
FROM company_seed_runs GROUP BY run_at, symbol HAVING count(*) > 1
