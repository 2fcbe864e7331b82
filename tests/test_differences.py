from countyflow.operators.differences import differences, differing_ranges, digest_levels
from countyflow.plans.county_sync import collection_differences
from countyflow.tables import read_table

SCHEMA = "url string, item_no int, name string, geo struct<x:double>, size int"


def expected(copy, current):
    """Differences of two dictionaries of rows, by comparing all."""
    out = {}
    for key in copy.keys() | current.keys():
        old, new = copy.get(key), current.get(key)
        if old is None or new is None:
            out[key] = ("added" if old is None else "removed", None)
        elif old != new:
            out[key] = ("changed", sorted(f for f in old if old[f] != new[f]))
    return out


def by_key(df):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return {(r.pop("url"), r.pop("item_no")): r for r in rows}


def found(df):
    rows = df.collect()
    out = {(r.url, r.item_no): (r.difference, r.fields) for r in rows}
    assert len(out) == len(rows)
    return out


def test_differences(spark):
    rows = [(f"u{i // 5}", i % 5, f"n{i}", (float(i),) if i % 3 else None, i) for i in range(400)]
    other = rows[5:] + [("new", 0, None, None, None)]
    other[10] = (*other[10][:2], "renamed", (None,), other[10][4])
    other[50] = (*other[50][:3], (None,) if other[50][3] is None else None, other[50][4])
    copy, current = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(other, SCHEMA).repartition(3)
    want = expected(by_key(copy), by_key(current))
    assert found(differences(copy, current, "url", "item_no", depth=2)) == want and len(want) == 8
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(differences(current, copy, "url", "item_no", depth=2)) == {k: (swapped[d], f) for k, (d, f) in want.items()}
    assert found(differences(copy, copy.repartition(5), "url", "item_no")) == found(differences(copy.limit(0), copy.limit(0), "url", "item_no")) == {}
    opened = differing_ranges(*(digest_levels(df, "url", "item_no", 2) for df in (copy, current)))
    assert 1 <= opened.count() <= 4  # those of the four pages that differ
