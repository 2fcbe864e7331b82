import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from countyflow import presets
from countyflow.operators.as_of import join_as_of
from countyflow.plans.past_tables import as_of_fetch, enrich_as_of_fetch
from countyflow.sources.html_tables import table_grid
from countyflow.tables import read_table


def test_join_as_of(spark):
    day = 86_400
    left = spark.createDataFrame([(i, dt.datetime.fromtimestamp(s)) for i, s in enumerate([5, 10, day, 3 * day, 9 * day])], "i int, at timestamp")
    right = spark.createDataFrame([(dt.datetime.fromtimestamp(s), t, v) for s, t, v in [(10, 1, "a"), (10, 2, "b"), (3 * day + 1, 0, "c")]], "at timestamp, t int, v string")
    assert {r.i: r.v for r in join_as_of(left, right, "at", "t", "v").collect()} == {0: None, 1: "b", 2: "b", 3: "b", 4: "c"}


def text_of(r):
    charset = re.search(r'charset\s*=\s*"?([^;"\s]+)', r.content_type or "", re.I)
    name = charset[1].lower() if charset and r.source == "peer_population_page" else "utf-8"
    return bytes(r.body).decode("latin-1" if name in ("iso-8859-1", "latin-1") else name, "replace")


def listed_codes(text):
    names, inside = {}, False
    for line in re.split(r"\r\n|\r|\n", text):
        if presets.STATE_SECTION_START in line:
            inside = True
        elif presets.COUNTY_SECTION_START in line:
            break
        elif inside and len(line.split()) > 1:
            names[line.split()[0]] = " ".join(line.split()[1:]).upper()
    return names


def page_rows(text, headers, flat):
    """(name, population) of each row of a page, if it has all headers."""
    n, cells = table_grid(text)
    top = {}
    for row, col, is_header, value in cells:
        if is_header and (flat or row == 0):
            top.setdefault(col, []).append(value)
    titles = {" ".join(own): col for col, own in reversed(top.items())}
    if not set(headers) <= set(titles):
        return []
    name, population = [titles[h] for h in headers if h in presets.ENRICHMENT_HEADERS]
    body = {}
    for row, col, is_header, value in cells:
        if not is_header:
            body.setdefault(row, {})[col] = value
    return [((own.get(name) or "").upper(), own.get(population)) for own in body.values()]


def past_rows(log, peers):
    """What every record had as reference data, by going through the log in order of time."""
    fetches = {r.fetch_id: r for r in log if r.status == 200 and r.body is not None}
    codes, usa, brasil, out = {}, [], [], Counter()
    order = sorted(fetches.values(), key=lambda r: (r.fetched_at, r.source == "county_api", r.fetch_id))
    for r in order:
        text = text_of(r)
        if r.source == "fips_listing":
            codes = listed_codes(text) or codes
        elif r.source == "state_population_page":
            usa = page_rows(text, presets.STATE_POPULATION_HEADERS, True) or usa
        elif r.source == "peer_population_page":
            brasil = page_rows(text, presets.PEER_POPULATION_HEADERS, False) or brasil
        else:
            try:
                records = json.loads(text)
            except ValueError:
                continue
            for i, record in enumerate(records if isinstance(records, list) else []):
                code = record.get("fips_county")
                prefix = None if code is None else str(code)[:2]
                state = codes.get(prefix)
                pops = [p for name, p in usa if name == state and state] or [None]
                mates = [p for name, p in peers if name == state and state] or [None]
                for pop in pops:
                    number = (pop or "").replace(",", "")
                    for mate in mates:
                        for theirs in [p for name, p in brasil if name == mate and mate] or [None]:
                            out[r.fetch_id, i, prefix, state, int(number) if number.isdigit() else None, mate, theirs] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_enrichment_as_of_fetch(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    peers = [(r.us_state.upper(), r.peer_state.upper()) for r in read_table(spark, folder, "state_peers").collect()]
    got = enrich_as_of_fetch(spark, folder).collect()
    rows = Counter((r.fetch_id, r.item_no, r.fips_state, r.state_name, r.usa_state_pop, r.br_state, r.br_state_pop) for r in got)
    assert rows == past_rows(read_table(spark, folder, "fetch_log").collect(), peers)


def test_later_fetches_change_no_earlier_row(spark, tiny_dir):
    log, peers = read_table(spark, tiny_dir, "fetch_log"), read_table(spark, tiny_dir, "state_peers")
    middle = log.selectExpr("timestamp_micros(cast(avg(unix_micros(fetched_at)) as bigint)) at").first().at
    early = log.where(log.fetched_at <= middle)
    whole = as_of_fetch(log, peers)
    assert Counter(map(str, as_of_fetch(early, peers).collect())) == Counter(map(str, whole.where(whole.fetched_at <= middle).collect()))
