"""Reference SQL (DuckDB dialect) for the report datasets.

Each constant states in plain SQL what one dataset returns, over views named
``case_feed`` and ``population``.  They are written independently of the
Spark plans so the test suite can compare the two.
"""

from cumulus.functions.text import WHITE_SPACE
from cumulus.plans.rules import POPULATION_OVERRIDES


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _date_from_parts(y: str, m: str, d: str) -> str:
    """DuckDB expression: the date of integer parts, null unless it exists."""
    return (
        f"(CASE WHEN ({m}) BETWEEN 1 AND 12 THEN CASE WHEN ({d}) BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) "
        f"THEN make_date({y}, {m}, {d}) END END)"
    )


def parse_date_sql(column: str) -> str:
    """DuckDB expression for the report-date rule."""
    t = f"trim({column}, {_quote(WHITE_SPACE)})"
    month, day = f"split_part({t}, '/', 1)::INT", f"split_part({t}, '/', 2)::INT"
    short = _date_from_parts(f"2000 + split_part({t}, '/', 3)::INT", month, day)
    long = _date_from_parts(f"split_part({t}, '/', 3)::INT", month, day)
    iso = _date_from_parts(f"substr({t}, 1, 4)::INT", f"substr({t}, 6, 2)::INT", f"substr({t}, 9, 2)::INT")
    return (
        f"(CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}$') THEN {short} "
        f"WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN {long} "
        f"WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN {iso} END)"
    )


def rate_sql(num: str, den: str, per: str = "100.0", digits: int = 2, zero_over_zero: str = "0.0") -> str:
    """DuckDB expression for the guarded, half-to-even rounded rate."""
    ratio = f"({num})::DOUBLE / ({den})::DOUBLE * {per}"
    rounded = f"round_even({ratio}, 0)" if digits == 0 else f"round_even({ratio} * {10**digits}.0, 0) / {10**digits}.0"
    return (
        f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL "
        f"WHEN ({den}) = 0 THEN CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE WHEN ({num}) < 0 THEN '-inf'::DOUBLE "
        f"ELSE {zero_over_zero}::DOUBLE END ELSE {rounded} END)"
    )


SHIP_SQL = (
    "(coalesce(contains(province, 'Grand Princess'), false) OR coalesce(contains(province, 'Diamond Princess'), false) "
    "OR coalesce(contains(country, 'Diamond Princess'), false) OR coalesce(contains(country, 'MS Zaandam'), false))"
)

RAW_CTE = f"""raw AS (
  SELECT province, country, {parse_date_sql('date')} AS date, confirmed, deaths, recovered FROM case_feed
)"""

CLEAN_CTE = (
    RAW_CTE
    + f""",
clean AS (
  SELECT coalesce(province, '') AS province,
         CASE WHEN country = 'Mainland China' THEN 'China' ELSE country END AS country,
         date,
         coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths, coalesce(recovered, 0) AS recovered,
         coalesce(confirmed - deaths - recovered, 0) AS active
  FROM raw WHERE NOT {SHIP_SQL} AND country IS NOT NULL AND date IS NOT NULL
)"""
)

DAILY_CTE = (
    CLEAN_CTE
    + """,
country_totals AS (
  SELECT country, date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
         sum(recovered)::BIGINT AS recovered, sum(active)::BIGINT AS active
  FROM clean GROUP BY country, date
),
daily AS (
  SELECT country, date, confirmed, deaths, recovered, active,
         greatest(coalesce(confirmed - lag(confirmed) OVER w, 0), 0) AS new_cases,
         coalesce(deaths - lag(deaths) OVER w, 0) AS new_deaths,
         coalesce(recovered - lag(recovered) OVER w, 0) AS new_recovered
  FROM country_totals WINDOW w AS (PARTITION BY country ORDER BY date)
)"""
)


def _rates(prefix: str = "") -> str:
    return ", ".join(
        [
            rate_sql(f"{prefix}deaths", f"{prefix}confirmed") + " AS deaths_per_100_cases",
            rate_sql(f"{prefix}recovered", f"{prefix}confirmed") + " AS recovered_per_100_cases",
            rate_sql(f"{prefix}deaths", f"{prefix}recovered") + " AS deaths_per_100_recovered",
        ]
    )


_OVERRIDES = ", ".join(f"({_quote(k)}, {v})" for k, v in POPULATION_OVERRIDES.items())

SCORECARD_CTE = (
    DAILY_CTE
    + f""",
last_day AS (SELECT max(date) AS L FROM daily),
snapshot AS (
  SELECT country, confirmed, deaths, recovered, active, new_cases, {_rates()}
  FROM daily WHERE date = (SELECT L FROM last_day)
),
overrides(country, population) AS (VALUES {_OVERRIDES}),
per_capita AS (
  SELECT s.*, coalesce(o.population, p.population)::BIGINT AS population,
         {rate_sql('s.confirmed', 'coalesce(o.population, p.population)', '1000000.0', 0, 'NULL')} AS cases_per_million
  FROM snapshot s LEFT JOIN population p ON p.country = s.country LEFT JOIN overrides o ON o.country = s.country
),
weekly AS (
  SELECT n.country, b.confirmed AS confirmed_last_week, n.confirmed - b.confirmed AS week_change,
         {rate_sql('n.confirmed - b.confirmed', 'b.confirmed', zero_over_zero='NULL')} AS week_pct_increase
  FROM daily n JOIN daily b ON n.country = b.country
  WHERE n.date = (SELECT L FROM last_day) AND b.date = (SELECT L FROM last_day) - INTERVAL 7 DAY
),
scorecard AS (
  SELECT pc.*, w.confirmed_last_week, w.week_change, w.week_pct_increase
  FROM per_capita pc JOIN weekly w ON pc.country = w.country
)"""
)

LATEST_CTE = CLEAN_CTE + """,
province_latest AS (SELECT * FROM clean WHERE date = (SELECT max(date) FROM clean))"""

READ_CASES = "WITH " + RAW_CTE + " SELECT * FROM raw"

CLEAN_CASES = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

SHIP_CASES = "WITH " + RAW_CTE + f" SELECT * FROM raw WHERE {SHIP_SQL}"

SHIP_LATEST = (
    "WITH " + RAW_CTE + f", ships AS (SELECT * FROM raw WHERE {SHIP_SQL}) "
    "SELECT * FROM ships WHERE date = (SELECT max(date) FROM ships)"
)

COUNTRY_DAILY = "WITH " + DAILY_CTE + " SELECT * FROM daily"

DAY_WISE = (
    "WITH "
    + DAILY_CTE
    + f""", g AS (
  SELECT date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered,
         sum(active)::BIGINT AS active, sum(new_cases)::BIGINT AS new_cases,
         count(*) FILTER (WHERE confirmed <> 0) AS n_countries
  FROM daily GROUP BY date)
SELECT date, confirmed, deaths, recovered, active, new_cases, {_rates()}, n_countries FROM g"""
)

COUNTRY_SNAPSHOT = "WITH " + SCORECARD_CTE + " SELECT * FROM snapshot"

COUNTRY_PER_CAPITA = "WITH " + SCORECARD_CTE + " SELECT * FROM per_capita"

WEEKLY_CHANGE = "WITH " + SCORECARD_CTE + " SELECT * FROM weekly"

COUNTRY_WISE = "WITH " + SCORECARD_CTE + " SELECT * FROM scorecard"

MISSING_POPULATION = (
    "WITH "
    + SCORECARD_CTE
    + """ SELECT pc.country, (SELECT count(*) FROM clean c WHERE c.country = pc.country) AS reports
FROM per_capita pc WHERE pc.population IS NULL"""
)

_METRICS = [
    ("confirmed", "confirmed"),
    ("deaths", "deaths"),
    ("recovered", "recovered"),
    ("active", "active"),
    ("deaths_per_100_cases", "deaths_per_100_cases"),
    ("recovered_per_100_cases", "recovered_per_100_cases"),
    ("new_cases", "new_cases"),
    ("cases_per_million", "CASE WHEN population > 1000000 THEN cases_per_million END"),
    ("week_change", "week_change"),
    ("week_pct_increase", "CASE WHEN confirmed > 100 THEN week_pct_increase END"),
]

LEADERBOARDS = (
    "WITH "
    + SCORECARD_CTE
    + ", long AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS metric, country, ({e})::DOUBLE AS value FROM scorecard" for m, e in _METRICS)
    + """), ranked AS (
  SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC, country COLLATE "binary" ASC)::INT AS rank,
         country, value FROM long WHERE value IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 15"""
)

DEATHS_VS_CONFIRMED = (
    "WITH "
    + SCORECARD_CTE
    + """, ranked AS (
  SELECT row_number() OVER (ORDER BY deaths DESC, country ASC)::INT AS rank, country, confirmed, deaths FROM scorecard)
SELECT rank, country, confirmed, deaths,
       CASE WHEN confirmed > 0 THEN log10(confirmed) END AS log10_confirmed,
       CASE WHEN deaths > 0 THEN log10(deaths) END AS log10_deaths
FROM ranked WHERE rank <= 15"""
)

CASES_OVER_TIME = (
    "WITH "
    + CLEAN_CTE
    + """, g AS (SELECT date, sum(recovered)::BIGINT AS r, sum(deaths)::BIGINT AS d, sum(active)::BIGINT AS a
              FROM clean GROUP BY date)
SELECT date, 'Recovered' AS status, r AS count FROM g UNION ALL
SELECT date, 'Deaths', d FROM g UNION ALL SELECT date, 'Active', a FROM g"""
)

LATEST_COMPOSITION = (
    "WITH "
    + LATEST_CTE
    + """, g AS (SELECT date, sum(active)::BIGINT AS a, sum(deaths)::BIGINT AS d, sum(recovered)::BIGINT AS r
              FROM province_latest GROUP BY date)
SELECT date, 'Active' AS status, a AS count FROM g UNION ALL
SELECT date, 'Deaths', d FROM g UNION ALL SELECT date, 'Recovered', r FROM g"""
)

COUNTRY_SERIES = (
    "WITH "
    + DAILY_CTE
    + """ SELECT country, date, 'Confirmed' AS metric, confirmed AS value FROM daily UNION ALL
SELECT country, date, 'Deaths', deaths FROM daily UNION ALL SELECT country, date, 'New cases', new_cases FROM daily"""
)

PROVINCE_LATEST = "WITH " + LATEST_CTE + " SELECT * FROM province_latest"

REGION_HIERARCHY = (
    "WITH "
    + LATEST_CTE
    + """ SELECT 0 AS level, country, province, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
FROM province_latest GROUP BY country, province UNION ALL
SELECT 1, country, NULL, sum(confirmed)::BIGINT, sum(deaths)::BIGINT FROM province_latest GROUP BY country UNION ALL
SELECT 3, NULL, NULL, sum(confirmed)::BIGINT, sum(deaths)::BIGINT FROM province_latest HAVING count(*) > 0"""
)

REGION_HIERARCHY_DAILY = (
    "WITH "
    + CLEAN_CTE
    + """ SELECT date, 0 AS level, country, province, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
FROM clean GROUP BY date, country, province UNION ALL
SELECT date, 1, country, NULL, sum(confirmed)::BIGINT, sum(deaths)::BIGINT FROM clean GROUP BY date, country UNION ALL
SELECT date, 3, NULL, NULL, sum(confirmed)::BIGINT, sum(deaths)::BIGINT FROM clean GROUP BY date"""
)

TOP_REGIONS_LATEST = (
    "WITH "
    + LATEST_CTE
    + """, r AS (SELECT country, province, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
              FROM province_latest GROUP BY country, province),
ranked AS (SELECT row_number() OVER (ORDER BY confirmed DESC, country ASC, province ASC)::INT AS rank, * FROM r)
SELECT rank, country, province, confirmed, deaths FROM ranked WHERE rank <= 15"""
)

NEW_CASE_DAYS = "WITH " + DAILY_CTE + " SELECT country, date, new_cases FROM daily WHERE new_cases > 0"

ACTIVE_GRID = (
    "WITH "
    + DAILY_CTE
    + """ SELECT c.country, d.date, x.active
FROM (SELECT DISTINCT country FROM daily) c CROSS JOIN (SELECT DISTINCT date FROM daily) d
LEFT JOIN daily x ON x.country = c.country AND x.date = d.date"""
)

EPIDEMIC_SPAN = (
    "WITH "
    + CLEAN_CTE
    + """, g AS (SELECT country, date, sum(confirmed) AS c, max(confirmed) AS m FROM clean GROUP BY country, date),
i AS (SELECT *, c - lag(c) OVER (PARTITION BY country ORDER BY date) AS inc FROM g),
s AS (SELECT country, min(date) FILTER (WHERE m > 0) AS start_date,
             max(date) FILTER (WHERE inc > 0) + INTERVAL 1 DAY AS finish FROM i GROUP BY country)
SELECT country, start_date, finish::DATE AS finish_date, (finish::DATE - start_date)::BIGINT AS days
FROM s WHERE start_date IS NOT NULL"""
)

COUNTRY_INCREMENTS = (
    "WITH "
    + CLEAN_CTE
    + """, g AS (SELECT country, date, sum(confirmed)::BIGINT AS c, sum(deaths)::BIGINT AS d FROM clean GROUP BY country, date)
SELECT country, date, c - lag(c) OVER w AS confirmed_delta, d - lag(d) OVER w AS deaths_delta
FROM g WINDOW w AS (PARTITION BY country ORDER BY date)"""
)

_CAL = """year(date)::INT AS year,
  floor((dayofyear(date) - 1 + (isodow(make_date(year(date), 1, 1)) - 1)) / 7)::INT AS week,
  (isodow(date) - 1)::INT AS weekday"""

CALENDAR_NEW_CASES = (
    "WITH "
    + CLEAN_CTE
    + f""", t AS (SELECT date, sum(confirmed)::BIGINT AS c FROM clean GROUP BY date)
SELECT date, {_CAL}, c - lag(c) OVER (ORDER BY date) AS value FROM t"""
)

CALENDAR_NEW_COUNTRIES = (
    "WITH "
    + CLEAN_CTE
    + f""", t AS (SELECT date, count(DISTINCT country) AS n FROM clean WHERE confirmed <> 0 GROUP BY date)
SELECT date, {_CAL}, n - lag(n) OVER (ORDER BY date) AS value FROM t"""
)

_EPIDEMICS = """SELECT 'COVID-19' AS epidemic, 2019 AS start_year, 2020 AS end_year,
       sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths FROM province_latest
UNION ALL SELECT * FROM (VALUES ('SARS', 2003, 2004, 8096::BIGINT, 774::BIGINT), ('EBOLA', 2014, 2016, 28646, 11323),
  ('MERS', 2012, 2017, 2494, 858), ('H1N1', 2009, 2010, 6724149, 19654))"""

EPIDEMIC_COMPARISON = (
    "WITH "
    + LATEST_CTE
    + f", e AS ({_EPIDEMICS}) SELECT epidemic, start_year::INT AS start_year, end_year::INT AS end_year, "
    f"confirmed, deaths, {rate_sql('deaths', 'confirmed', zero_over_zero='NULL')} AS mortality FROM e"
)

EPIDEMIC_COMPARISON_LONG = (
    "WITH "
    + LATEST_CTE
    + f", e AS ({_EPIDEMICS}), c AS (SELECT *, {rate_sql('deaths', 'confirmed', zero_over_zero='NULL')} AS mortality FROM e) "
    """SELECT epidemic, 'confirmed' AS metric, confirmed::DOUBLE AS value FROM c UNION ALL
SELECT epidemic, 'deaths', deaths::DOUBLE FROM c UNION ALL SELECT epidemic, 'mortality', mortality FROM c"""
)

PROVINCE_DAILY_CTE = (
    CLEAN_CTE
    + """, pg AS (SELECT country, province, date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
               FROM clean GROUP BY country, province, date),
province_daily AS (
  SELECT *, confirmed - lag(confirmed) OVER w AS new_confirmed, deaths - lag(deaths) OVER w AS new_deaths
  FROM pg WINDOW w AS (PARTITION BY country, province ORDER BY date))"""
)

PROVINCE_DAILY = "WITH " + PROVINCE_DAILY_CTE + " SELECT * FROM province_daily"

COUNTRY_RATES_DAILY = "WITH " + DAILY_CTE + f" SELECT country, date, {_rates()} FROM daily"

COUNTRY_PEAK_DAY = (
    "WITH "
    + DAILY_CTE
    + """ SELECT country, arg_min(date, (-new_cases, date)) AS peak_date, max(new_cases) AS peak_new_cases
FROM daily GROUP BY country"""
)

WEEKLY_CHANGE_DAILY = (
    "WITH "
    + DAILY_CTE
    + f""" SELECT n.country, n.date, b.confirmed AS confirmed_last_week, n.confirmed - b.confirmed AS week_change,
  {rate_sql('n.confirmed - b.confirmed', 'b.confirmed', zero_over_zero='NULL')} AS week_pct_increase
FROM daily n JOIN daily b ON n.country = b.country AND b.date = n.date - INTERVAL 7 DAY"""
)

WEEKLY_COUNTRY_TOTALS = (
    "WITH "
    + DAILY_CTE
    + f""", c AS (SELECT *, {_CAL} FROM daily)
SELECT country, year, week, sum(new_cases)::BIGINT AS new_cases_sum, max(date) AS last_date,
       arg_max(confirmed, date) AS last_confirmed, count(*) AS days_reported
FROM c GROUP BY country, year, week"""
)

COUNTRY_SNAPSHOT_ASOF = (
    "WITH "
    + DAILY_CTE
    + """ SELECT country, max(date) AS as_of_date, arg_max(confirmed, date) AS confirmed, arg_max(deaths, date) AS deaths,
  arg_max(recovered, date) AS recovered, arg_max(active, date) AS active
FROM daily WHERE date <= (SELECT max(date) FROM daily) GROUP BY country"""
)

FEED_SUMMARY = (
    "WITH "
    + CLEAN_CTE
    + """ SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT country) AS countries,
  count(DISTINCT (country, province)) AS regions, count(*) AS rows,
  sum(confirmed) FILTER (WHERE date = (SELECT max(date) FROM clean))::BIGINT AS confirmed_latest,
  sum(deaths) FILTER (WHERE date = (SELECT max(date) FROM clean))::BIGINT AS deaths_latest
FROM clean"""
)

READ_POPULATION = "SELECT country, population FROM population"

POPULATION_PROFILE = f"""SELECT country, population,
  try_cast(regexp_extract(trim(yearly_change, {_quote(WHITE_SPACE)}), '^([+-]?(\\d+(\\.\\d*)?|\\.\\d+)) %$', 1) AS DOUBLE) AS yearly_change_pct,
  net_change, density, land_area, migrants,
  CASE WHEN regexp_matches(trim(fert_rate, {_quote(WHITE_SPACE)}), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')
       THEN try_cast(trim(fert_rate, {_quote(WHITE_SPACE)}) AS DOUBLE) END AS fert_rate,
  CASE WHEN regexp_matches(trim(med_age, {_quote(WHITE_SPACE)}), '^[+-]?\\d+$')
       THEN try_cast(trim(med_age, {_quote(WHITE_SPACE)}) AS INT) END AS med_age,
  try_cast(regexp_extract(trim(urban_pop, {_quote(WHITE_SPACE)}), '^([+-]?(\\d+(\\.\\d*)?|\\.\\d+)) %$', 1) AS DOUBLE) AS urban_pop_pct,
  try_cast(regexp_extract(trim(world_share, {_quote(WHITE_SPACE)}), '^([+-]?(\\d+(\\.\\d*)?|\\.\\d+)) %$', 1) AS DOUBLE) AS world_share_pct
FROM population"""

_SUITE_SQL = {
    "clean_cases": CLEAN_CASES,
    "ship_cases": SHIP_CASES,
    "ship_latest": SHIP_LATEST,
    "country_daily": COUNTRY_DAILY,
    "day_wise": DAY_WISE,
    "country_snapshot": COUNTRY_SNAPSHOT,
    "country_per_capita": COUNTRY_PER_CAPITA,
    "weekly_change": WEEKLY_CHANGE,
    "country_wise": COUNTRY_WISE,
    "cases_over_time": CASES_OVER_TIME,
    "latest_composition": LATEST_COMPOSITION,
    "leaderboards": LEADERBOARDS,
    "deaths_vs_confirmed": DEATHS_VS_CONFIRMED,
    "country_series": COUNTRY_SERIES,
    "province_latest": PROVINCE_LATEST,
    "region_hierarchy": REGION_HIERARCHY,
    "new_case_days": NEW_CASE_DAYS,
    "active_matrix": "WITH " + DAILY_CTE + " SELECT DISTINCT country FROM daily",
    "epidemic_span": EPIDEMIC_SPAN,
    "country_increments": COUNTRY_INCREMENTS,
    "calendar_new_cases": CALENDAR_NEW_CASES,
    "calendar_new_countries": CALENDAR_NEW_COUNTRIES,
    "epidemic_comparison": EPIDEMIC_COMPARISON,
    "epidemic_comparison_long": EPIDEMIC_COMPARISON_LONG,
}

# Row count of every dataset the whole report job writes.
REPORT_SUITE_BUILD = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in _SUITE_SQL.items()
)

COUNTRY_RECOVERY_LAG = (
    "WITH "
    + CLEAN_CTE
    + """, first AS (
    SELECT country, min(date) FILTER (confirmed > 0) AS first_case_date, min(date) FILTER (recovered > 0) AS first_recovery_date
    FROM clean GROUP BY country)
SELECT *, CAST(first_recovery_date - first_case_date AS BIGINT) AS lag_days FROM first WHERE first_case_date IS NOT NULL"""
)

_PLAIN_NAME = r"regexp_replace(replace(lower(strip_accents(country)), '&', 'and'), '[^\p{L}\p{Nd}]', '', 'g')"

POPULATION_NAME_MATCHES = f"""WITH {CLEAN_CTE},
missing AS (
  SELECT DISTINCT country, {_PLAIN_NAME} AS plain FROM clean WHERE country NOT IN (SELECT country FROM population)),
entries AS (SELECT country AS name, {_PLAIN_NAME} AS plain, population FROM population),
pairs AS (
  SELECT m.country, e.name, e.population, greatest(length(m.plain), length(e.plain)) AS longer,
         CASE WHEN longer = 0 THEN 0 ELSE 1 - levenshtein(m.plain, e.plain) / longer END AS similarity
  FROM missing m CROSS JOIN entries e)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY similarity DESC, encode(name)))::INT AS rank,
       name AS population_country, similarity, population
FROM pairs QUALIFY rank <= 3"""
