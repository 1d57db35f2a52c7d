"""Reference SQL (DuckDB dialect) for the feed audits, chart exports and the
latest-version merges, over views ``case_feed`` and ``feed_batches``."""

from cumulus.plans.reports_sql import CLEAN_CTE, PROVINCE_DAILY_CTE, SHIP_SQL, parse_date_sql

PARSE_REPORT_DATES = f"SELECT date_text, {parse_date_sql('date_text')} AS date FROM (SELECT DISTINCT date AS date_text FROM case_feed)"

FEED_QUARANTINE = f"""WITH c AS (
  SELECT *, CASE WHEN country IS NULL THEN 'null_country'
                 WHEN {parse_date_sql('date')} IS NULL THEN 'bad_date'
                 WHEN confirmed < 0 OR deaths < 0 OR recovered < 0 THEN 'negative_count' END AS reason
  FROM case_feed)
SELECT province, country, date, confirmed, deaths, recovered, batch_id, loaded_at, reason FROM c WHERE reason IS NOT NULL"""

VALID_CTE = f"""valid AS (
  SELECT province, country, {parse_date_sql('date')} AS date, confirmed, deaths, recovered, batch_id, loaded_at
  FROM case_feed WHERE country IS NOT NULL AND {parse_date_sql('date')} IS NOT NULL
)"""

LATEST_VERSIONS_CTE = (
    VALID_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province, country, date
    ORDER BY loaded_at DESC, batch_id DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
             recovered DESC NULLS LAST) AS rn
  FROM valid),
latest AS (SELECT province, country, date, confirmed, deaths, recovered, batch_id, loaded_at FROM ranked WHERE rn = 1)"""
)

FEED_UPSERT_LATEST = "WITH " + LATEST_VERSIONS_CTE + " SELECT * FROM latest"

_LATEST_CLEAN = (
    LATEST_VERSIONS_CTE
    + f""",
lclean AS (
  SELECT coalesce(province, '') AS province,
         CASE WHEN country = 'Mainland China' THEN 'China' ELSE country END AS country, date,
         coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths, coalesce(recovered, 0) AS recovered,
         coalesce(confirmed - deaths - recovered, 0) AS active
  FROM latest WHERE NOT {SHIP_SQL})"""
)

COUNTRY_DAILY_FROM_LATEST = (
    "WITH "
    + _LATEST_CLEAN
    + """, t AS (SELECT country, date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
                  sum(recovered)::BIGINT AS recovered, sum(active)::BIGINT AS active FROM lclean GROUP BY country, date)
SELECT country, date, confirmed, deaths, recovered, active,
       greatest(coalesce(confirmed - lag(confirmed) OVER w, 0), 0) AS new_cases,
       coalesce(deaths - lag(deaths) OVER w, 0) AS new_deaths,
       coalesce(recovered - lag(recovered) OVER w, 0) AS new_recovered
FROM t WINDOW w AS (PARTITION BY country ORDER BY date)"""
)

GLOBAL_TOTALS_FROM_LATEST = (
    "WITH "
    + _LATEST_CLEAN
    + """ SELECT date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered,
       sum(active)::BIGINT AS active, count(DISTINCT (country, province)) AS regions
FROM lclean GROUP BY date"""
)

REVISION_CHANGES = (
    "WITH "
    + VALID_CTE
    + """, o AS (
  SELECT *, row_number() OVER (PARTITION BY province, country, date
      ORDER BY loaded_at, batch_id, confirmed NULLS FIRST, deaths NULLS FIRST, recovered NULLS FIRST) AS up,
    row_number() OVER (PARTITION BY province, country, date
      ORDER BY loaded_at DESC, batch_id DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
               recovered DESC NULLS LAST) AS down
  FROM valid),
k AS (SELECT province, country, date, count(DISTINCT (confirmed, deaths, recovered)) AS versions
      FROM valid GROUP BY province, country, date)
SELECT k.province, k.country, k.date, k.versions,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at, f.confirmed AS first_confirmed,
       l.confirmed AS last_confirmed, f.deaths AS first_deaths, l.deaths AS last_deaths
FROM k JOIN o f ON f.province IS NOT DISTINCT FROM k.province AND f.country = k.country AND f.date = k.date AND f.up = 1
       JOIN o l ON l.province IS NOT DISTINCT FROM k.province AND l.country = k.country AND l.date = k.date AND l.down = 1
WHERE k.versions >= 2"""
)

DUPLICATE_ROWS_AUDIT = """SELECT province, country, lat, lon, date, confirmed, deaths, recovered, who_region, batch_id, loaded_at,
       count(*) AS copies
FROM case_feed GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVALS = f"""WITH p AS (SELECT province, country, {parse_date_sql('date')} AS date, batch_id, loaded_at FROM case_feed)
SELECT *, (CAST(timezone('UTC', loaded_at) AS DATE) - date)::INT AS lateness_days FROM p
WHERE date IS NOT NULL AND CAST(timezone('UTC', loaded_at) AS DATE) - date >= 2"""

REPORTING_GAPS = (
    "WITH "
    + CLEAN_CTE
    + """, d AS (SELECT DISTINCT country, province, date FROM clean),
p AS (SELECT *, lag(date) OVER (PARTITION BY country, province ORDER BY date) AS prev FROM d)
SELECT country, province, (prev + INTERVAL 1 DAY)::DATE AS gap_start, (date - INTERVAL 1 DAY)::DATE AS gap_end,
       (date - prev - 1)::INT AS gap_days
FROM p WHERE date - prev > 1"""
)

DOWNWARD_CORRECTIONS = (
    "WITH "
    + PROVINCE_DAILY_CTE
    + """ SELECT country, province, date, confirmed, confirmed - new_confirmed AS previous_confirmed,
       -new_confirmed AS "drop" FROM province_daily WHERE new_confirmed < 0"""
)

STALE_REGIONS = (
    "WITH "
    + CLEAN_CTE
    + """, r AS (SELECT country, province, date, sum(confirmed)::BIGINT AS c FROM clean GROUP BY country, province, date),
l AS (SELECT country, province, max(date) AS last_date, arg_max(c, date) AS last_confirmed FROM r GROUP BY country, province)
SELECT country, province, last_date, ((SELECT max(date) FROM clean) - last_date)::INT AS days_silent, last_confirmed
FROM l WHERE last_date < (SELECT max(date) FROM clean)"""
)

REPORTING_COVERAGE = (
    "WITH "
    + CLEAN_CTE
    + """ SELECT date, count(DISTINCT (country, province)) AS regions, count(DISTINCT country) AS countries,
       count(*) AS rows FROM clean GROUP BY date"""
)

COUNTRY_NAME_VARIANTS = f"""WITH s AS (SELECT country, count(*) AS rows FROM case_feed WHERE country IS NOT NULL GROUP BY country),
n AS (SELECT lower(trim(country, {chr(39)}{''}{chr(39)} || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133)
       || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
       || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
       || chr(12288))) AS norm, country, rows FROM s)
SELECT norm, country, rows FROM n WHERE norm IN (SELECT norm FROM n GROUP BY norm HAVING count(*) >= 2)"""

_FILES = """f AS (
  SELECT DISTINCT batch_id, file_name, publisher, received_at, declared_rows FROM feed_batches),
k AS (
  SELECT *, CASE WHEN ends_with(file_name, '_late.csv') THEN 'late' WHEN ends_with(file_name, '_rev.csv') THEN 'revision'
                 WHEN ends_with(file_name, '.csv') THEN 'daily' END AS kind,
         CASE WHEN regexp_matches(file_name, '^\\d{2}-\\d{2}-\\d{4}')
              THEN make_date(substr(file_name, 7, 4)::INT, substr(file_name, 1, 2)::INT, substr(file_name, 4, 2)::INT)
         END AS report_date
  FROM f)"""

PUBLISHER_TIMELINESS = (
    "WITH "
    + _FILES
    + """ SELECT publisher, count(DISTINCT batch_id) AS files,
  count(DISTINCT batch_id) FILTER (WHERE kind = 'daily') AS daily_files,
  count(DISTINCT batch_id) FILTER (WHERE kind = 'late') AS late_files,
  count(DISTINCT batch_id) FILTER (WHERE kind = 'revision') AS revision_files,
  min(received_at) AS first_received, max(received_at) AS last_received,
  avg((epoch_us(received_at) - (date_diff('day', DATE '1970-01-01', report_date) + 1) * 86400000000) / 3600000000.0)
    FILTER (WHERE kind = 'daily') AS mean_daily_delay_hours
FROM k GROUP BY publisher"""
)

DELIVERY_RECONCILIATION = """WITH m AS (SELECT DISTINCT batch_id, file_name, publisher, declared_rows FROM feed_batches),
a AS (SELECT batch_id, count(*) AS actual_rows FROM case_feed GROUP BY batch_id),
j AS (SELECT coalesce(m.batch_id, a.batch_id) AS batch_id, m.file_name, m.publisher, m.declared_rows,
             coalesce(a.actual_rows, 0) AS actual_rows, m.batch_id IS NOT NULL AS listed
      FROM m FULL OUTER JOIN a ON m.batch_id = a.batch_id)
SELECT batch_id, file_name, publisher, declared_rows, actual_rows,
       CASE WHEN NOT listed THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows = actual_rows THEN 'ok' ELSE 'mismatch' END AS status FROM j"""

_ALL_ROWS_CTE = f"""r AS (
  SELECT {parse_date_sql('date')} AS date, coalesce(confirmed, 0) AS c, coalesce(deaths, 0) AS d,
         coalesce(recovered, 0) AS rec, coalesce(confirmed - deaths - recovered, 0) AS a FROM case_feed)"""

FEED_STATUS_LONG = (
    "WITH "
    + _ALL_ROWS_CTE
    + """, g AS (SELECT date, sum(rec)::BIGINT AS rec, sum(d)::BIGINT AS d, sum(a)::BIGINT AS a FROM r GROUP BY date)
SELECT date, 'Recovered' AS status, rec AS count FROM g UNION ALL SELECT date, 'Deaths', d FROM g
UNION ALL SELECT date, 'Active', a FROM g"""
)

FEED_DAILY_TOTALS = (
    "WITH " + _ALL_ROWS_CTE + " SELECT date, sum(c)::BIGINT AS confirmed, sum(d)::BIGINT AS deaths FROM r GROUP BY date"
)

CHART_RECORDS_ROUNDTRIP = FEED_STATUS_LONG

WITHDRAW_BAD_DELIVERIES = f"""WITH {LATEST_VERSIONS_CTE},
reconciled AS ({DELIVERY_RECONCILIATION}),
bad AS (SELECT DISTINCT batch_id FROM reconciled WHERE status = 'mismatch'),
rest AS (
  SELECT * FROM valid WHERE batch_id NOT IN (FROM bad)
  QUALIFY row_number() OVER (PARTITION BY province, country, date
    ORDER BY loaded_at DESC, batch_id DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1)
SELECT o.province, o.country, o.date, o.batch_id AS withdrawn_batch_id,
       CASE WHEN n.batch_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       o.confirmed AS old_confirmed, o.deaths AS old_deaths,
       n.batch_id AS new_batch_id, n.confirmed AS new_confirmed, n.deaths AS new_deaths
FROM latest o LEFT JOIN rest n ON o.province IS NOT DISTINCT FROM n.province AND o.country = n.country AND o.date = n.date
WHERE o.batch_id IN (FROM bad)"""
