"""The whole flow on small hand-made inputs: landed payloads -> collections -> final table.

All names and numbers below are made up for the test; the page headers differ from the
defaults and are passed as header maps, and the peer map is the library's fixed one.
"""

import datetime as dt

import pytest

from countyflow import presets
from countyflow.operators.enrich import enrich, map_values, rename_columns, state_dimension
from countyflow.operators.find import find_one
from countyflow.plans import refresh
from countyflow.sources.collections import read_collection

COUNTY_JSON = """[{"county_name": "a", "fips_county": "05001"},
 {"county_name": "b", "fips_county": "51003"},
 {"county_name": "c", "fips_county": "34005"},
 {"county_name": "d", "fips_county": "11001"},
 {"county_name": "e", "fips_county": "5001"},
 {"county_name": "f", "fips_county": "99001"},
 {"county_name": "g"},
 {"county_name": "h", "fips_county": "49001"},
 {"county_name": "i", "fips_county": "04001"}]"""

FIPS_TEXT = """00 before the section
  state-level    place
   FIPS code     name
      04   ARIZONA
      05   ARKANSAS
      11   DISTRICT   OF COLUMBIA
      34   NEW JERSEY
      49   UTAH
      50   VERMONT
      51   VIRGINIA
      lonely

 county-level      place
    05001  after the section
"""

US_PAGE = """<table class="infobox"><tr><td>decoy</td></tr></table>
<table class="sortable wikitable">
<tr><th rowspan="2">State or territory</th><th colspan="2">Census population<sup>[8]</sup><sup>[a]</sup></th></tr>
<tr><th>July 1, 2023 (est.)</th><th>Earlier</th></tr>
<tr><th><a href="#">Arizona</a></th><td>7,400,000</td><td>1</td></tr>
<tr><th>Arkansas</th><td>3,000,000</td><td>2</td></tr>
<tr><th>District of Columbia</th><td>680,000</td><td>3</td></tr>
<tr><th>New Jersey</th><td>9,300,000</td><td>4</td></tr>
<tr><th>Vermont</th><td>650,000</td><td>5</td></tr>
<tr><th>Virginia</th><td>8,700,000</td><td></td></tr>
</table>"""

BR_PAGE = """<table class="wikitable">
<tr><th>Unidade federativa</th><th>População (Estimativa 2024)<sup>[2]</sup></th></tr>
<tr><td>Acre</td><td>880 000</td></tr>
<tr><td>Alagoas</td><td>3 200 000</td></tr>
<tr><td>Ceará</td><td>9 200 000</td></tr>
<tr><td>Espírito Santo</td><td>4 100 000</td></tr>
</table>"""

US_HEADERS = {
    "State or territory State or territory": "region",
    "Census population[8][a] July 1, 2023 (est.)": "pop_2030",
}
BR_HEADERS = {"Unidade federativa": "territorial_unit", "População (Estimativa 2024)[2]": "pop_2030"}

EXPECTED = {
    ("ALAGOAS", "ARKANSAS", "a", "05001", "05", 3000000, "3 200 000"),
    ("CEARÁ", "VIRGINIA", "b", "51003", "51", 8700000, "9 200 000"),
    ("CEARÁ", "NEW JERSEY", "c", "34005", "34", 9300000, "9 200 000"),
    (None, "DISTRICT OF COLUMBIA", "d", "11001", "11", 680000, None),
    ("ACRE", "VERMONT", "e", "5001", "50", 650000, "880 000"),
    (None, None, "f", "99001", "99", None, None),
    (None, None, "g", None, None, None, None),
    ("ESPÍRITO SANTO", "UTAH", "h", "49001", "49", None, "4 100 000"),
    ("SANTA CATARINA", "ARIZONA", "i", "04001", "04", 7400000, None),
}


@pytest.fixture
def fetch_log(spark):
    t = dt.datetime(2031, 1, 1)
    rows = [
        (1, "county_api", "u1", 200, t, "application/json", COUNTY_JSON.encode()),
        (2, "fips_listing", "u2", 200, t, "text/plain", FIPS_TEXT.encode()),
        (3, "state_population_page", "u3", 200, t, "text/html; charset=UTF-8", US_PAGE.encode()),
        (4, "peer_population_page", "u4", 200, t, "text/html; charset=ISO-8859-1", BR_PAGE.encode("latin-1")),
        (5, "county_api", "u1", 500, t + dt.timedelta(hours=1), "text/html", b"<html>error</html>"),
    ]
    return spark.createDataFrame(
        rows, "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary"
    )


def test_payloads_to_final_table(spark, fetch_log, tmp_path):
    root = str(tmp_path / "col")
    counts = dict(refresh.ingest_sources_into(spark, fetch_log, root, US_HEADERS, BR_HEADERS).collect())
    assert counts == {"county": 9, "fips": 8, "state_population": 6, "peer_population": 4}
    fips = read_collection(spark, root, "fips")
    assert ("FIPS", "code name") in {(r.fips_code, r.state_name) for r in fips.collect()}
    peers = spark.createDataFrame(list(presets.PEER_MAP.items()), "us_state string, peer_state string")
    final = refresh.rebuild_final(
        spark,
        read_collection(spark, root, "county"),
        fips,
        read_collection(spark, root, "state_population"),
        peers,
        read_collection(spark, root, "peer_population"),
        root,
    )
    got = {(r.br_state, r.state_name, r.county_name, r.fips_county, r.fips_state, r.usa_state_pop, r.br_state_pop)
           for r in final.collect()}
    assert got == EXPECTED
    assert final.columns[:2] == ["br_state", "state_name"] and final.columns[-3:] == ["fips_state", "usa_state_pop", "br_state_pop"]


def test_padding_moves_short_codes_to_their_state(spark):
    counties = spark.createDataFrame([("e", "5001"), ("x", None)], "county_name string, fips_county string")
    dim = spark.createDataFrame([("05", "ARKANSAS", 1, "B", "2"), ("50", "VERMONT", 3, "A", "4")],
                                "fips_code string, state_name string, usa_state_pop long, br_state string, br_state_pop string")
    out = {r.county_name: (r.fips_county, r.state_name) for r in enrich(counties, dim, pad_to=5).collect()}
    assert out == {"e": ("05001", "ARKANSAS"), "x": (None, None)}


def test_repeated_names_multiply_rows_and_accents_must_match(spark):
    fips = spark.createDataFrame([("01", "Ceara Land", 1)], "fips_code string, state_name string, line_no int")
    usa = spark.createDataFrame([("ceara land", 5), ("CEARA LAND", 6)], "region string, pop_2030 long")
    peers = spark.createDataFrame([("CEARA LAND", "Ceará")], "us_state string, peer_state string")
    br = spark.createDataFrame([("Ceara", "1"), ("Ceará[3]", "2"), ("ceará", "3")], "territorial_unit string, pop_2030 string")
    rows = state_dimension(fips, usa, peers, br).collect()
    assert sorted((r.usa_state_pop, r.br_state_pop) for r in rows) == [(5, "3"), (6, "3")]


def test_rename_fails_listing_available_columns(spark):
    df = spark.createDataFrame([(1,)], "`State or territory` long")
    with pytest.raises(KeyError) as err:
        rename_columns(df, {"Census population[8][a]": "pop"})
    assert "State or territory" in str(err.value)


def test_literal_peer_map_and_find_one_without_match(spark):
    df = spark.createDataFrame([("UTAH",), ("NOWHERE",), (None,)], "s string")
    assert [r.p for r in df.select(map_values("s").alias("p")).collect()] == ["ESPÍRITO SANTO", None, None]
    assert find_one(df, {"s": "ELSEWHERE"}, ["s"]).count() == 0


def test_refresh_all_equals_sql_enrichment_of_its_collections(spark, data_dir, tmp_path):
    import os
    from collections import Counter

    import duckdb

    from countyflow.plans import enrichment_sql
    from countyflow.sources.collections import committed_version

    from .helpers import _norm, spark_rows

    root = str(tmp_path / "all")
    final = refresh.refresh_all(spark, data_dir, root)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    stored = {"county_docs": "county", "fips_states": "fips", "state_population": "state_population",
              "peer_population": "peer_population"}
    for view, name in stored.items():
        version = committed_version(spark, root, name)
        path = version.replace("file:", "") + "/*.parquet" if version else os.path.join(data_dir, f"{view}.parquet")
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW state_peers AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'state_peers.parquet')}')")
    want = Counter(tuple(_norm(x) for x in r) for r in con.sql(enrichment_sql.ENRICH_COUNTIES_SQL).fetchall())
    assert Counter(spark_rows(final)) == want and sum(want.values()) > 0
