-- Tracked attribute changes between consecutive versions of each company.
WITH lines AS (
  SELECT run_at, symbol, company_name, sector, industry, market_cap_tier FROM company_seed_runs
  UNION ALL
  SELECT TIMESTAMP '2027-01-04 18:00:00', symbol, company_name, sector, industry, market_cap_tier
  FROM companies
), states AS (
  SELECT run_at, symbol, min(company_name) AS company_name, min(sector) AS sector,
         min(industry) AS industry, min(market_cap_tier) AS market_cap_tier
  FROM lines GROUP BY run_at, symbol
  HAVING count(DISTINCT (company_name, sector, industry, market_cap_tier)) = 1
), marked AS (
  SELECT *, lag((company_name, sector, industry, market_cap_tier))
            OVER (PARTITION BY symbol ORDER BY run_at) AS prev
  FROM states
), versions AS (
  SELECT symbol, company_name, sector, industry, market_cap_tier, run_at AS valid_from
  FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM (company_name, sector, industry, market_cap_tier)
), history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to FROM versions
), dim AS (
  SELECT md5(symbol || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS company_key,
         symbol, company_name, sector, industry, market_cap_tier, valid_from, valid_to,
         valid_to IS NULL AS is_current
  FROM history
), pairs AS (
  SELECT symbol, valid_from AS changed_at, lag(valid_from) OVER w AS prev_from,
         lag(company_name) OVER w AS o1, company_name AS n1, lag(sector) OVER w AS o2, sector AS n2,
         lag(industry) OVER w AS o3, industry AS n3, lag(market_cap_tier) OVER w AS o4,
         market_cap_tier AS n4
  FROM history WINDOW w AS (PARTITION BY symbol ORDER BY valid_from)
)
SELECT symbol, changed_at, 'company_name' AS column_name, o1 AS old_value, n1 AS new_value
FROM pairs WHERE prev_from IS NOT NULL AND o1 IS DISTINCT FROM n1
UNION ALL SELECT symbol, changed_at, 'sector', o2, n2 FROM pairs WHERE prev_from IS NOT NULL AND o2 IS DISTINCT FROM n2
UNION ALL SELECT symbol, changed_at, 'industry', o3, n3 FROM pairs WHERE prev_from IS NOT NULL AND o3 IS DISTINCT FROM n3
UNION ALL SELECT symbol, changed_at, 'market_cap_tier', o4, n4 FROM pairs WHERE prev_from IS NOT NULL AND o4 IS DISTINCT FROM n4
