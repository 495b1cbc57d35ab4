-- assemble features: plain-SQL statement of the result (DuckDB).
SELECT country,
       [CAST(share_gdp_military AS DOUBLE), CAST(share_govt_spend_military AS DOUBLE),
        CAST(gdp_per_capita_current_usd AS DOUBLE), CAST(gcf_percent_gdp AS DOUBLE),
        CAST(life_expectancy_total AS DOUBLE), CAST(net_migration AS DOUBLE),
        CAST(trade_percent_gdp AS DOUBLE)] AS features
FROM country_panel
