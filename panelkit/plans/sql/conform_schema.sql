-- conform schema: plain-SQL statement of the result (DuckDB).
SELECT country, CAST(constant_2023_usd_military AS DOUBLE) AS constant_2023_usd_military, CAST(current_usd_military AS DOUBLE) AS current_usd_military, CAST(share_gdp_military AS DOUBLE) AS share_gdp_military, CAST(per_capita_military AS DOUBLE) AS per_capita_military, CAST(share_govt_spend_military AS DOUBLE) AS share_govt_spend_military, CAST(exports_percent_gdp AS DOUBLE) AS exports_percent_gdp, CAST(gdp_per_capita_2015_usd AS DOUBLE) AS gdp_per_capita_2015_usd, CAST(gdp_per_capita_current_usd AS DOUBLE) AS gdp_per_capita_current_usd, CAST(gcf_percent_gdp AS DOUBLE) AS gcf_percent_gdp, CAST(life_expectancy_female AS DOUBLE) AS life_expectancy_female, CAST(life_expectancy_male AS DOUBLE) AS life_expectancy_male, CAST(life_expectancy_total AS DOUBLE) AS life_expectancy_total, CAST(net_migration AS DOUBLE) AS net_migration, CAST(trade_percent_gdp AS DOUBLE) AS trade_percent_gdp
FROM country_panel
