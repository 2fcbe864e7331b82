"""Reference SQL (DuckDB dialect) stating what the county reports return, used to test them."""

# Copies once, then the cleaned code, state code and digit-only counts.
MEASURED_DOCS = r"""
dd AS (SELECT DISTINCT * EXCLUDE (_id, ingested_at) FROM county_docs),
m AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(trim(fips_county), '\.0$', ''), '[0-9]{1,5}')
         THEN lpad(regexp_replace(trim(fips_county), '\.0$', ''), 5, '0') END AS code5,
    CASE WHEN regexp_full_match(trim(asd_cases), '[0-9]+') THEN TRY_CAST(trim(asd_cases) AS BIGINT) END AS cases,
    CASE WHEN regexp_full_match(replace(population, ',', ''), '[0-9]+')
         THEN TRY_CAST(replace(population, ',', '') AS BIGINT) END AS pop
  FROM dd),
mc AS (SELECT *, substring(code5, 1, 2) AS state_code FROM m WHERE code5 IS NOT NULL)
"""

UNITS = (
    MEASURED_DOCS
    + """,
units AS (
  SELECT code5, survey_year, substring(code5, 1, 2) AS state_code,
         CAST(sum(cases) AS BIGINT) AS cases_total, CAST(sum(pop) AS BIGINT) AS pop_total,
         sum(cases) / sum(pop) AS prevalence
  FROM mc WHERE cases IS NOT NULL AND pop IS NOT NULL
  GROUP BY code5, survey_year HAVING sum(pop) > 0)
"""
)

STATE_YEAR_PREVALENCE_SQL = (
    "WITH "
    + MEASURED_DOCS
    + """,
names AS (SELECT fips_code, upper(arg_max(state_name, line_no)) AS state_name FROM fips_states GROUP BY fips_code),
agg AS (
  SELECT state_code, survey_year, count(*) AS docs, count(DISTINCT code5) AS counties,
    CAST(coalesce(sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN cases END), 0) AS BIGINT) AS cases_total,
    CAST(coalesce(sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN pop END), 0) AS BIGINT) AS pop_total
  FROM mc GROUP BY state_code, survey_year)
SELECT a.state_code, a.survey_year, n.state_name, a.docs, a.counties, a.cases_total, a.pop_total,
       CASE WHEN a.pop_total <> 0 THEN a.cases_total / a.pop_total END AS prevalence
FROM agg a LEFT JOIN names n ON a.state_code = n.fips_code
"""
)

CATEGORY_DISTRIBUTION_SQL = (
    "WITH "
    + MEASURED_DOCS
    + """
SELECT state_code,
  count(*) FILTER (WHERE trim(map_category) = '<1%') AS below_1,
  count(*) FILTER (WHERE trim(map_category) = '1-5%') AS from_1_to_5,
  count(*) FILTER (WHERE trim(map_category) = '>5%') AS above_5,
  count(*) FILTER (WHERE map_category IS NULL OR trim(map_category) NOT IN ('<1%', '1-5%', '>5%')) AS unknown,
  count(*) AS total
FROM mc GROUP BY state_code
"""
)

TOP_COUNTIES_BY_PREVALENCE_SQL = (
    "WITH "
    + UNITS
    + """
SELECT state_code, survey_year, rank, code5, cases_total, pop_total, prevalence FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state_code, survey_year
                                    ORDER BY prevalence DESC, code5) AS INTEGER) AS rank FROM units)
WHERE rank <= 5
"""
)

COUNTY_PREVALENCE_PERCENTILE_SQL = (
    "WITH "
    + UNITS
    + """
SELECT code5, survey_year, state_code, cases_total, pop_total, prevalence,
  count(*) OVER g AS n,
  CAST(rank() OVER (PARTITION BY state_code, survey_year ORDER BY prevalence DESC) AS INTEGER) AS rank_desc,
  CASE WHEN count(*) OVER g > 1
       THEN (rank() OVER (PARTITION BY state_code, survey_year ORDER BY prevalence) - 1) / (count(*) OVER g - 1)
       ELSE 0.0 END AS percentile
FROM units WINDOW g AS (PARTITION BY state_code, survey_year)
"""
)

PREVALENCE_OUTLIERS_SQL = (
    "WITH "
    + UNITS
    + """,
s AS (SELECT state_code, survey_year, avg(prevalence) AS mean, stddev_pop(prevalence) AS sd
      FROM units GROUP BY state_code, survey_year HAVING count(*) >= 3)
SELECT u.code5, u.survey_year, u.state_code, u.prevalence, s.mean, s.sd, (u.prevalence - s.mean) / s.sd AS z
FROM units u JOIN s ON u.state_code = s.state_code AND u.survey_year = s.survey_year
WHERE s.sd > 0 AND abs((u.prevalence - s.mean) / s.sd) > 3
"""
)

GEO_GRID_PREVALENCE_SQL = (
    "WITH "
    + MEASURED_DOCS
    + """
SELECT CAST(floor(geo.latitude) AS INTEGER) AS cell_lat, CAST(floor(geo.longitude) AS INTEGER) AS cell_lon,
  survey_year, count(*) AS docs, CAST(sum(cases) AS BIGINT) AS cases_total, CAST(sum(pop) AS BIGINT) AS pop_total,
  CASE WHEN sum(pop) <> 0 THEN sum(cases) / sum(pop) END AS prevalence
FROM m WHERE cases IS NOT NULL AND pop IS NOT NULL AND geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL
GROUP BY 1, 2, 3
"""
)

STATE_PREVALENCE_TREND_SQL = (
    "WITH s AS ("
    + STATE_YEAR_PREVALENCE_SQL
    + """),
y AS (SELECT state_code, CAST(survey_year AS INTEGER) AS year, prevalence FROM s
      WHERE regexp_full_match(survey_year, '[0-9]{4}') AND prevalence IS NOT NULL)
SELECT state_code, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
  covar_pop(year, prevalence) / var_pop(year) AS slope,
  arg_min(prevalence, year) AS first_prev, arg_max(prevalence, year) AS last_prev
FROM y GROUP BY state_code HAVING count(*) >= 2
"""
)

CATEGORY_TRANSITIONS_SQL = (
    "WITH "
    + UNITS
    + """,
c AS (SELECT code5, CAST(survey_year AS INTEGER) AS year,
        CASE WHEN prevalence < 0.01 THEN '<1%' WHEN prevalence < 0.05 THEN '1-5%' ELSE '>5%' END AS category
      FROM units WHERE regexp_full_match(survey_year, '[0-9]{4}')),
p AS (SELECT year AS from_year, lead(year) OVER w AS to_year, category AS from_category,
        lead(category) OVER w AS to_category FROM c WINDOW w AS (PARTITION BY code5 ORDER BY year))
SELECT from_year, to_year, from_category, to_category, count(*) AS counties
FROM p WHERE to_year IS NOT NULL GROUP BY ALL
"""
)

STATE_ABBR_CONFLICTS_SQL = r"""
WITH m AS (
  SELECT upper(trim(state_abbr)) AS abbr,
    substring(lpad(regexp_replace(trim(fips_county), '\.0$', ''), 5, '0'), 1, 2) AS state_code
  FROM county_docs
  WHERE regexp_full_match(regexp_replace(trim(fips_county), '\.0$', ''), '[0-9]{1,5}') AND state_abbr IS NOT NULL),
p AS (SELECT state_code, abbr, count(*) AS n FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY n DESC, abbr) AS rk,
        count(*) OVER (PARTITION BY state_code) AS abbrs, sum(n) OVER (PARTITION BY state_code) AS total FROM p)
SELECT state_code, abbrs, abbr AS top_abbr, n AS top_rows, CAST(total - n AS BIGINT) AS other_rows
FROM r WHERE rk = 1 AND abbrs >= 2
"""

DUPLICATE_DOCUMENTS_REPORT_SQL = """
SELECT arg_min(_id, (ingested_at, _id)) AS keep_id, count(*) AS copies, min(ingested_at) AS first_at,
       max(ingested_at) AS last_at, fips_county, survey_year
FROM county_docs
GROUP BY survey_year, state_abbr, county_name, fips_county, asd_cases, population, prevalence,
         prevalence_ci, map_category, geo
HAVING count(*) >= 2
"""

READ_COUNTY_COLLECTION_SQL = "SELECT * EXCLUDE (_id) FROM county_docs"

FIND_COUNTIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, _id) AS INTEGER) AS pos, *
FROM county_docs WHERE map_category = '>5%' ORDER BY ingested_at, _id LIMIT 100
"""

FIND_ONE_COUNTY_SQL = """
SELECT * FROM county_docs WHERE fips_county = '27053' ORDER BY ingested_at, _id LIMIT 1
"""

VALIDATE_COUNTY_DOCS_SQL = r"""
WITH m AS (
  SELECT _id, survey_year, map_category,
    CASE WHEN regexp_full_match(regexp_replace(trim(fips_county), '\.0$', ''), '[0-9]{1,5}')
         THEN lpad(regexp_replace(trim(fips_county), '\.0$', ''), 5, '0') END AS code5,
    CASE WHEN regexp_full_match(trim(asd_cases), '[0-9]+') THEN TRY_CAST(trim(asd_cases) AS BIGINT) END AS cases,
    CASE WHEN regexp_full_match(replace(population, ',', ''), '[0-9]+')
         THEN TRY_CAST(replace(population, ',', '') AS BIGINT) END AS pop
  FROM county_docs),
i AS (
  SELECT _id, list_sort(list_distinct(list_filter([
    CASE WHEN code5 IS NULL THEN 'bad_code' END,
    CASE WHEN code5 IS NOT NULL AND substring(code5, 1, 2) NOT IN (SELECT fips_code FROM fips_states)
         THEN 'unknown_state' END,
    CASE WHEN cases IS NULL THEN 'no_cases' END,
    CASE WHEN pop IS NULL OR pop = 0 THEN 'no_pop' END,
    CASE WHEN cases > pop THEN 'cases_above_pop' END,
    CASE WHEN NOT coalesce(regexp_full_match(trim(survey_year), '[0-9]{4}'), false) THEN 'no_year' END,
    CASE WHEN map_category IS NULL OR map_category NOT IN ('<1%', '1-5%', '>5%') THEN 'bad_category' END
  ], lambda x: x IS NOT NULL))) AS issues FROM m)
SELECT _id, issues FROM i WHERE len(issues) > 0
"""

COUNTY_HISTORY_VERSIONS_SQL = r"""
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(trim(fips_county), '\.0$', ''), '[0-9]{1,5}')
                 THEN lpad(regexp_replace(trim(fips_county), '\.0$', ''), 5, '0') END AS code5
  FROM county_docs),
f AS (
  SELECT *, CASE WHEN lag(_id) OVER w IS NULL OR NOT (
      county_name IS NOT DISTINCT FROM lag(county_name) OVER w AND asd_cases IS NOT DISTINCT FROM lag(asd_cases) OVER w
      AND population IS NOT DISTINCT FROM lag(population) OVER w AND prevalence IS NOT DISTINCT FROM lag(prevalence) OVER w
      AND map_category IS NOT DISTINCT FROM lag(map_category) OVER w) THEN 1 ELSE 0 END AS s
  FROM m WHERE code5 IS NOT NULL AND survey_year IS NOT NULL
  WINDOW w AS (PARTITION BY code5, survey_year ORDER BY ingested_at, _id)),
v AS (SELECT *, CAST(sum(s) OVER (PARTITION BY code5, survey_year ORDER BY ingested_at, _id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version FROM f),
g AS (SELECT code5, survey_year, version, any_value(county_name) AS county_name, any_value(asd_cases) AS asd_cases,
        any_value(population) AS population, any_value(prevalence) AS prevalence, any_value(map_category) AS map_category,
        min(ingested_at) AS valid_from, count(*) AS docs FROM v GROUP BY ALL)
SELECT code5, survey_year, version, county_name, asd_cases, population, prevalence, map_category, valid_from,
  lead(valid_from) OVER (PARTITION BY code5, survey_year ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY code5, survey_year ORDER BY version) IS NULL AS is_current, docs
FROM g
"""

COUNTY_NAME_VARIANTS_SQL = r"""
WITH m AS (
  SELECT lpad(regexp_replace(trim(fips_county), '\.0$', ''), 5, '0') AS code5, county_name,
    lower(trim(regexp_replace(nfc_normalize(county_name),
      '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS norm
  FROM county_docs
  WHERE regexp_full_match(regexp_replace(trim(fips_county), '\.0$', ''), '[0-9]{1,5}') AND county_name IS NOT NULL),
k AS (SELECT * FROM m WHERE norm <> ''),
t AS (SELECT code5, norm, count(*) AS n FROM k GROUP BY ALL),
top AS (SELECT code5, arg_min(norm, (-n, norm)) AS top_name, max(n) AS top_rows FROM t GROUP BY code5)
SELECT k.code5, count(*) AS docs, count(DISTINCT county_name) AS raw_names, count(DISTINCT norm) AS norm_names,
       any_value(top.top_name) AS top_name, any_value(top.top_rows) / count(*) AS top_share
FROM k JOIN top ON k.code5 = top.code5 GROUP BY k.code5
"""

PREVALENCE_INTERVAL_CHECK_SQL = r"""
WITH m AS (
  SELECT _id, survey_year,
    CASE WHEN regexp_full_match(regexp_replace(trim(fips_county), '\.0$', ''), '[0-9]{1,5}')
         THEN lpad(regexp_replace(trim(fips_county), '\.0$', ''), 5, '0') END AS code5,
    CASE WHEN regexp_full_match(trim(prevalence), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(prevalence) AS DOUBLE) END AS prevalence,
    coalesce(regexp_full_match(prevalence_ci,
      '\s*(?:([0-9]+(?:\.[0-9]+)?)\s*\(\s*)?([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)\s*\)?\s*'), false) AS parsed,
    regexp_extract(prevalence_ci,
      '^\s*(?:([0-9]+(?:\.[0-9]+)?)\s*\(\s*)?([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)\s*\)?\s*$',
      ['p', 'lo', 'hi']) AS g
  FROM county_docs),
v AS (
  SELECT _id, code5, survey_year, prevalence,
    CASE WHEN parsed THEN TRY_CAST(nullif(g.p, '') AS DOUBLE) END AS ci_point,
    CASE WHEN parsed THEN TRY_CAST(g.lo AS DOUBLE) END AS ci_low,
    CASE WHEN parsed THEN TRY_CAST(g.hi AS DOUBLE) END AS ci_high, parsed
  FROM m)
SELECT _id, code5, survey_year, prevalence, ci_point, ci_low, ci_high,
  CASE WHEN NOT parsed THEN 'no_interval' WHEN prevalence IS NULL THEN 'no_prevalence'
       WHEN ci_low > ci_high THEN 'inverted'
       WHEN ci_point IS NOT NULL AND ci_point <> prevalence THEN 'point_mismatch'
       WHEN prevalence < ci_low OR prevalence > ci_high THEN 'outside' ELSE 'ok' END AS status
FROM v
"""
