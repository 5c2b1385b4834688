-- The company seed as written: every line, values unchanged.
SELECT symbol, company_name, sector, industry, market_cap_tier FROM companies
