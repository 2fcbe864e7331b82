"""Property tests: many generated cases per Spark job."""

import html
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from countyflow.functions.measures import prevalence, prevalence_label
from countyflow.operators.enrich import latest_lookup
from countyflow.sources.html_tables import table_cells
from countyflow.sources.messages import accepted_messages, encode_json


def _round(x: float, places: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=400))
def test_prevalence_rounds_like_python(spark, pairs):
    df = spark.createDataFrame(pairs, "cases long, pop long").select(
        "cases", "pop", prevalence("cases", "pop").alias("p")
    ).select("cases", "pop", "p", prevalence_label("p").alias("l"))
    for r in df.collect():
        p = _round(r.cases / r.pop, 6)
        assert r.p == p
        assert r.l == f"{_round(p, 1):.1f} (-)"


cell_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(cell_text, min_size=1, max_size=4), min_size=1, max_size=5), st.lists(cell_text, min_size=1, max_size=4))
def test_table_to_html_to_cells(body, header):
    rows = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r) + "</tr>" for r in body)
    head = "<tr>" + "".join(f"<th>{html.escape(c)}</th>" for c in header) + "</tr>"
    page = f'<p>x</p><table class="a wikitable">{head}{rows}</table>'
    cells = table_cells(page)

    def norm(t):
        return " ".join(t.split())

    want = [(0, i, True, norm(c)) for i, c in enumerate(header)]
    want += [(r + 1, i, False, norm(c)) for r, row in enumerate(body) for i, c in enumerate(row)]
    assert cells == want


records = st.fixed_dictionaries({
    "fips_county": st.one_of(st.none(), st.integers(0, 99999)),
    "county_name": st.one_of(st.none(), st.text(max_size=20)),
    "cases_asd": st.one_of(st.none(), st.integers(0, 10**6)),
    "pop": st.one_of(st.none(), st.integers(0, 10**6)),
    "prevalence_asd": st.one_of(st.none(), st.floats(0, 10, allow_nan=False)),
    "prevalence_asd_ci": st.one_of(st.none(), st.text(max_size=10)),
    "map_category": st.one_of(st.none(), st.sampled_from(["<1%", "1-5%", ">5%"])),
})


@settings(max_examples=5, deadline=None)
@given(st.lists(records, min_size=1, max_size=200))
def test_json_round_trip(spark, recs):
    schema = ("fips_county long, county_name string, cases_asd long, pop long, prevalence_asd double, "
              "prevalence_asd_ci string, map_category string")
    order = ["fips_county", "county_name", "cases_asd", "pop", "prevalence_asd", "prevalence_asd_ci", "map_category"]
    df = spark.createDataFrame([tuple(r[k] for k in order) for r in recs], schema)
    msgs = encode_json(df).selectExpr("'t' AS topic", "0 AS partition", "monotonically_increasing_id() AS offset",
                                      "current_timestamp() AS timestamp", "value")
    back = accepted_messages(msgs).drop("topic", "partition", "offset", "timestamp")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["01", "02", "03", "04"]), st.text(max_size=5)), min_size=1, max_size=30),
       st.lists(st.sampled_from(["01", "02", "05", None]), min_size=1, max_size=50))
def test_lookup_keeps_row_count_and_takes_last(spark, dim_rows, keys):
    dim = spark.createDataFrame([(c, n, i) for i, (c, n) in enumerate(dim_rows)], "code string, name string, line int")
    facts = spark.createDataFrame([(k,) for k in keys], "code string")
    lk = latest_lookup(dim, "code", "name", "line")
    out = facts.join(lk, "code", "left").collect()
    assert len(out) == len(keys)
    last = {}
    for c, n in dim_rows:
        last[c] = n
    assert sorted((r.code or "", r.name or "") for r in out) == sorted((k or "", last.get(k, "") if k else "") for k in keys)
