-- Company history after the current seed is applied at 2027-01-04 18:00 on top of the past runs.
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
)
SELECT symbol, company_name, sector, industry, market_cap_tier, valid_from, valid_to FROM history
