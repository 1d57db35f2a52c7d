"""Reference SQL (DuckDB dialect) for the outbreak datasets.

They compare every row with every other where the library avoids it.
"""

from cumulus.plans.reports_sql import DAILY_CTE, SHIP_SQL, parse_date_sql, rate_sql
from cumulus.plans.rules import POPULATION_OVERRIDES

_ROWS = f"""feed AS (
  SELECT province, country, {parse_date_sql('date')} AS date, confirmed, deaths, recovered, lat, lon, batch_id, loaded_at FROM case_feed),
kept AS (SELECT * FROM feed WHERE NOT {SHIP_SQL} AND country IS NOT NULL AND date IS NOT NULL)"""

REGIONAL_HOTSPOTS = f"""WITH {_ROWS},
clean AS (
  SELECT coalesce(province, '') AS province, CASE WHEN country = 'Mainland China' THEN 'China' ELSE country END AS country,
         date, coalesce(confirmed, 0) AS confirmed, lat, lon FROM kept),
daily AS (SELECT country, province, date, sum(confirmed) AS confirmed FROM clean GROUP BY ALL),
increases AS (SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY country, province ORDER BY date) AS increase FROM daily),
week AS (
  SELECT country, province, coalesce(sum(increase) FILTER (date > (SELECT max(date) FROM clean) - 7), 0)::BIGINT AS week_cases
  FROM increases GROUP BY ALL),
places AS (
  SELECT country, province, radians(max(lat) FILTER (NOT isnan(lat))) AS la, radians(max(lon) FILTER (NOT isnan(lon))) AS lo
  FROM clean GROUP BY ALL),
regions AS (SELECT * FROM week JOIN places USING (country, province) WHERE la IS NOT NULL AND lo IS NOT NULL)
SELECT a.country, a.province, a.week_cases, count(*) AS nearby_regions, sum(b.week_cases)::BIGINT AS nearby_cases
FROM regions a JOIN regions b
  ON 2 * 6371 * asin(least(1, sqrt(sin((a.la - b.la) / 2) ** 2 + cos(a.la) * cos(b.la) * sin((a.lo - b.lo) / 2) ** 2))) <= 500
GROUP BY ALL"""

REPORTING_VINTAGES = f"""WITH {_ROWS},
arrived AS (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS day FROM kept),
moments AS (SELECT DISTINCT date, day AS known_on FROM arrived),
versions AS (
  SELECT m.date, m.known_on, confirmed, deaths FROM moments m JOIN arrived a ON a.date = m.date AND a.day <= m.known_on
  QUALIFY row_number() OVER (PARTITION BY m.date, m.known_on, province, country ORDER BY loaded_at DESC, batch_id DESC,
    confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1),
totals AS (
  SELECT date, known_on, coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths FROM versions GROUP BY ALL)
SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY date ORDER BY known_on) AS confirmed_change FROM totals"""

COUNTRY_GROWTH_CURVES = f"""WITH {DAILY_CTE},
begun AS (SELECT country, min(date) AS first_day FROM daily WHERE confirmed > 100 GROUP BY country)
SELECT d.country, d.date, (d.date - first_day)::INT AS day, d.confirmed, d.deaths,
  (d.date - (SELECT max(e.date) FROM daily e
     WHERE e.country = d.country AND e.date < d.date AND e.confirmed > 0 AND 2 * e.confirmed <= d.confirmed))::INT AS doubling_days
FROM daily d JOIN begun USING (country) WHERE d.date >= first_day"""

_OVERRIDES = " ".join(f"WHEN '{name.replace(chr(39), chr(39) * 2)}' THEN {number}" for name, number in POPULATION_OVERRIDES.items())

COUNTRY_INCIDENCE = f"""WITH {DAILY_CTE},
summed AS (
  SELECT country, date, (SELECT sum(new_cases) FROM daily e
    WHERE e.country = d.country AND e.date BETWEEN d.date - 6 AND d.date)::BIGINT AS new_cases_7d FROM daily d),
people AS (
  SELECT s.*, CASE s.country {_OVERRIDES} ELSE p.population END AS population FROM summed s LEFT JOIN population p ON p.country = s.country)
SELECT *, {rate_sql('new_cases_7d', 'population', '100000.0', zero_over_zero='NULL')} AS incidence_7d FROM people"""

MONTHLY_LEADERS = f"""WITH {DAILY_CTE},
monthly AS (SELECT date_trunc('month', date)::DATE AS month, country, sum(new_cases)::BIGINT AS new_cases FROM daily GROUP BY ALL)
SELECT month, country, new_cases,
  CASE WHEN all_cases > 0 THEN round_even(new_cases::DOUBLE / all_cases * 100 * 100, 0) / 100 END AS share_pct
FROM (SELECT *, sum(new_cases) OVER (PARTITION BY month) AS all_cases,
  row_number() OVER (PARTITION BY month ORDER BY new_cases DESC, encode(country)) AS place FROM monthly) WHERE place = 1"""

REGION_WATCH = f"""WITH {_ROWS},
moments AS (
  SELECT CASE WHEN country = 'Mainland China' THEN 'China' ELSE country END AS country, coalesce(province, '') AS province,
         loaded_at, max(date) AS date FROM kept GROUP BY ALL),
advances AS (
  SELECT * FROM moments
  QUALIFY date > coalesce(max(date) OVER (PARTITION BY country, province ORDER BY loaded_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '0001-01-01')),
followed AS (SELECT *, lead(loaded_at) OVER (PARTITION BY country, province ORDER BY loaded_at) AS resumed_at FROM advances)
SELECT country, province, loaded_at AS silent_since, date AS last_date, resumed_at FROM followed
WHERE coalesce(resumed_at, (SELECT max(loaded_at) FROM case_feed)) - loaded_at > INTERVAL 72 HOURS"""
