-- cast measures: plain-SQL statement of the result (DuckDB).
SELECT country,
       CASE WHEN regexp_full_match(constant_2023_usd, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(constant_2023_usd) AS DOUBLE) END AS constant_2023_usd,
       CASE WHEN regexp_full_match(current_usd, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(current_usd) AS DOUBLE) END AS current_usd,
       CASE WHEN regexp_full_match(share_of_gdp, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(share_of_gdp) AS DOUBLE) END AS share_of_gdp,
       CASE WHEN regexp_full_match(per_capita, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(per_capita) AS DOUBLE) END AS per_capita,
       CASE WHEN regexp_full_match(share_of_govt_spending, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(share_of_govt_spending) AS DOUBLE) END AS share_of_govt_spending
FROM spending_wide
