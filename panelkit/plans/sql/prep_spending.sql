-- prep spending: plain-SQL statement of the result (DuckDB).
SELECT country,
       constant_2023_usd AS constant_2023_usd_Military,
       current_usd AS current_usd_Military,
       share_of_gdp AS share_of_gdp_Military,
       per_capita AS per_capita_Military,
       share_of_govt_spending AS share_of_govt_spending_Military
FROM spending_wide
