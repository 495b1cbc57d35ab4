-- sanitize column names: plain-SQL statement of the result (DuckDB).
SELECT country, constant_2023_usd, current_usd, share_of_gdp, per_capita, share_of_govt_spending FROM spending_wide
