-- drop placeholder rows: plain-SQL statement of the result (DuckDB).
SELECT * FROM spending_wide
WHERE country IS NOT NULL AND country NOT IN ('..', '...', '0', '1')
  AND constant_2023_usd IS NOT NULL AND constant_2023_usd NOT IN ('..', '...', '0', '1')
  AND current_usd IS NOT NULL AND current_usd NOT IN ('..', '...', '0', '1')
  AND share_of_gdp IS NOT NULL AND share_of_gdp NOT IN ('..', '...', '0', '1')
  AND per_capita IS NOT NULL AND per_capita NOT IN ('..', '...', '0', '1')
  AND share_of_govt_spending IS NOT NULL AND share_of_govt_spending NOT IN ('..', '...', '0', '1')
