"""Reference SQL (DuckDB dialect) stating what the enrichment jobs return, used to test them."""

STATE_DIMENSION_SQL = """
codes AS (
  SELECT fips_code, upper(arg_max(state_name, line_no)) AS state_name
  FROM fips_states GROUP BY fips_code),
dim AS (
  SELECT c.fips_code, c.state_name, u.pop_2030 AS usa_state_pop,
         upper(p.peer_state) AS br_state, CAST(b.pop_2030 AS VARCHAR) AS br_state_pop
  FROM codes c
  LEFT JOIN state_population u ON upper(u.region) = c.state_name
  LEFT JOIN state_peers p ON p.us_state = c.state_name
  LEFT JOIN peer_population b ON upper(b.territorial_unit) = upper(p.peer_state))
"""

ENRICH_COUNTIES_SQL = (
    "WITH "
    + STATE_DIMENSION_SQL
    + """
SELECT d.br_state, d.state_name, k.survey_year, k.state_abbr, k.county_name, k.fips_county,
       k.asd_cases, k.population, k.prevalence, k.prevalence_ci, k.map_category, k.geo,
       k.ingested_at, substring(k.fips_county, 1, 2) AS fips_state, d.usa_state_pop, d.br_state_pop
FROM county_docs k LEFT JOIN dim d ON substring(k.fips_county, 1, 2) = d.fips_code
"""
)

ENRICH_COUNTIES_PADDED_SQL = (
    "WITH "
    + STATE_DIMENSION_SQL
    + """,
k AS (
  SELECT * REPLACE (CASE WHEN length(fips_county) < 5 THEN lpad(fips_county, 5, '0')
                         ELSE fips_county END AS fips_county)
  FROM county_docs)
SELECT d.br_state, d.state_name, k.survey_year, k.state_abbr, k.county_name, k.fips_county,
       k.asd_cases, k.population, k.prevalence, k.prevalence_ci, k.map_category, k.geo,
       k.ingested_at, substring(k.fips_county, 1, 2) AS fips_state, d.usa_state_pop, d.br_state_pop
FROM k LEFT JOIN dim d ON substring(k.fips_county, 1, 2) = d.fips_code
"""
)

UNMATCHED_COUNTIES_SQL = (
    "WITH e AS ("
    + ENRICH_COUNTIES_SQL
    + """)
SELECT reason, count(*) AS rows, count(DISTINCT fips_county) AS distinct_codes FROM (
  SELECT fips_county, CASE WHEN fips_county IS NULL THEN 'no_code'
    WHEN state_name IS NULL THEN 'no_state' WHEN usa_state_pop IS NULL THEN 'no_state_pop'
    WHEN br_state IS NULL THEN 'no_peer' WHEN br_state_pop IS NULL THEN 'no_peer_pop'
    ELSE 'complete' END AS reason FROM e) GROUP BY reason
"""
)

FINAL_STATE_DASHBOARD_SQL = (
    "WITH e AS ("
    + ENRICH_COUNTIES_SQL
    + """),
r AS (
  SELECT state_name, br_state, fips_county, usa_state_pop, br_state_pop,
         CASE WHEN regexp_full_match(trim(asd_cases), '[0-9]+') THEN CAST(trim(asd_cases) AS BIGINT) END AS cases,
         CASE WHEN regexp_full_match(replace(population, ',', ''), '[0-9]+')
              THEN CAST(replace(population, ',', '') AS BIGINT) END AS pop
  FROM e)
SELECT state_name, br_state, count(*) AS rows, count(DISTINCT fips_county) AS counties,
       CAST(coalesce(sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN cases END), 0) AS BIGINT) AS cases_total,
       CAST(coalesce(sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN pop END), 0) AS BIGINT) AS pop_total,
       CASE WHEN coalesce(sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN pop END), 0) <> 0 THEN
         coalesce(sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN cases END), 0) /
         sum(CASE WHEN cases IS NOT NULL AND pop IS NOT NULL THEN pop END) END AS prevalence,
       max(usa_state_pop) AS usa_state_pop, max(br_state_pop) AS br_state_pop
FROM r GROUP BY state_name, br_state
"""
)
