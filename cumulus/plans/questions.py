"""Questions over the report datasets, in SQL."""

# The country with the most new cases in each calendar month, and its share.
MONTHLY_LEADERS = """
WITH monthly AS (
  SELECT trunc(date, 'month') AS month, country, sum(new_cases) AS new_cases FROM country_daily GROUP BY ALL
)
SELECT month,
       min_by(country, struct(-new_cases, country)) AS country,
       max(new_cases) AS new_cases,
       rint(try_divide(CAST(max(new_cases) AS DOUBLE), CAST(sum(new_cases) AS DOUBLE)) * 100 * 100) / 100 AS share_pct
FROM monthly
GROUP BY month
"""
