"""Reference SQL (DuckDB dialect) stating what the reference-table reports return."""

# Unicode white space as one character class (tabs and no-break spaces included).
WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

FIPS_CODE_CONFLICTS_SQL = (
    r"""
WITH f AS (SELECT fips_code, line_no, upper(trim(regexp_replace(state_name, '"""
    + WHITE_SPACE
    + r"""', ' ', 'g'))) AS name FROM fips_states)
SELECT 'code' AS kind, fips_code AS value, count(*) AS entries, count(DISTINCT name) AS others,
       arg_max(name, line_no) AS current
FROM f GROUP BY fips_code HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'name', name, count(*), count(DISTINCT fips_code), arg_max(fips_code, line_no)
FROM f GROUP BY name HAVING count(DISTINCT fips_code) >= 2
"""
)

_COMPARED = (
    r"nullif(upper(trim(regexp_replace(regexp_replace({c}, '\[[\p{{L}}\p{{N}}]+\]', '', 'g'), '"
    + WHITE_SPACE.replace("{", "{{").replace("}", "}}")
    + r"', ' ', 'g'))), '')"
)

STATE_NAME_COVERAGE_SQL = f"""
WITH cur AS (SELECT arg_max(state_name, line_no) AS n FROM fips_states GROUP BY fips_code),
a AS (
  SELECT {_COMPARED.format(c="n")} AS name, 'codes' AS src FROM cur
  UNION ALL SELECT {_COMPARED.format(c="region")}, 'pop' FROM state_population
  UNION ALL SELECT {_COMPARED.format(c="us_state")}, 'peers' FROM state_peers)
SELECT name, bool_or(src = 'codes') AS in_codes, bool_or(src = 'pop') AS in_population,
       bool_or(src = 'peers') AS in_peers
FROM a WHERE name IS NOT NULL GROUP BY name
"""

_PEER_POP = (
    "CASE WHEN regexp_full_match(regexp_replace(pop_2030, '[ \\x{A0}]', '', 'g'), '[0-9]+') "
    "THEN CAST(regexp_replace(pop_2030, '[ \\x{A0}]', '', 'g') AS BIGINT) END"
)

PEER_POPULATION_COMPARISON_SQL = f"""
WITH u AS (SELECT upper(region) AS k, pop_2030 AS us_pop FROM state_population),
b AS (SELECT upper(territorial_unit) AS k, pop_2030 AS peer_pop_text, {_PEER_POP} AS peer_pop FROM peer_population)
SELECT p.us_state, p.peer_state, u.us_pop, b.peer_pop_text, b.peer_pop,
       CASE WHEN b.peer_pop <> 0 THEN u.us_pop / b.peer_pop END AS ratio
FROM state_peers p LEFT JOIN u ON p.us_state = u.k LEFT JOIN b ON p.peer_state = b.k
"""

PEER_PAIR_BY_POPULATION_SQL = f"""
WITH s AS (SELECT _id, region AS us_state, pop_2030 AS us_pop FROM state_population
           WHERE pop_2030 IS NOT NULL AND region <> 'Total'),
p AS (SELECT _id, territorial_unit AS peer_state, {_PEER_POP} AS peer_pop FROM peer_population),
r AS (SELECT s._id AS sid, s.us_state, s.us_pop, p.peer_state, p.peer_pop,
        row_number() OVER (PARTITION BY s._id ORDER BY abs(s.us_pop - p.peer_pop), p.peer_state, p._id) AS rk
      FROM s JOIN p ON p.peer_pop IS NOT NULL)
SELECT us_state, us_pop, peer_state, peer_pop, abs(us_pop - peer_pop) AS diff FROM r WHERE rk = 1
"""
