-- panel readback: plain-SQL statement of the result (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY country, constant_2023_usd_military NULLS FIRST, current_usd_military NULLS FIRST, share_gdp_military NULLS FIRST, per_capita_military NULLS FIRST, share_govt_spend_military NULLS FIRST, exports_percent_gdp NULLS FIRST, gdp_per_capita_2015_usd NULLS FIRST, gdp_per_capita_current_usd NULLS FIRST, gcf_percent_gdp NULLS FIRST, life_expectancy_female NULLS FIRST, life_expectancy_male NULLS FIRST, life_expectancy_total NULLS FIRST, net_migration NULLS FIRST, trade_percent_gdp NULLS FIRST) AS INTEGER) AS position, *
FROM country_panel
ORDER BY country, constant_2023_usd_military NULLS FIRST, current_usd_military NULLS FIRST, share_gdp_military NULLS FIRST, per_capita_military NULLS FIRST, share_govt_spend_military NULLS FIRST, exports_percent_gdp NULLS FIRST, gdp_per_capita_2015_usd NULLS FIRST, gdp_per_capita_current_usd NULLS FIRST, gcf_percent_gdp NULLS FIRST, life_expectancy_female NULLS FIRST, life_expectancy_male NULLS FIRST, life_expectancy_total NULLS FIRST, net_migration NULLS FIRST, trade_percent_gdp NULLS FIRST
LIMIT 20
