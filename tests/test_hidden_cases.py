import math
import re
from collections import defaultdict
from fractions import Fraction

from countyflow.plans.county_reports import hidden_case_bounds, state_hidden_case_bounds


def bounds(rows):
    """The bounds in plain Python."""
    found = defaultdict(lambda: [0] * 6)
    for year, code, cases, pop, percent in rows:
        code = re.sub(r"\.0\Z", "", (code or "").strip(" "))
        pop = (pop or "").replace(",", "")
        if not re.fullmatch("[0-9]{1,5}", code) or not re.fullmatch("[0-9]+", pop) or int(pop) == 0:
            continue
        out, pop, cases, percent = found[code.zfill(5)[:2], year], int(pop), (cases or "").strip(" "), (percent or "").strip(" ")
        if re.fullmatch("[0-9]+", cases):
            kind, low, high = 0, int(cases), int(cases)
        elif re.fullmatch(r"[0-9]+(\.[0-9]+)?", percent):
            low = max(0, math.ceil((Fraction(percent) - Fraction(1, 20)) * pop / 100))
            high = min(pop, math.floor((Fraction(percent) + Fraction(1, 20)) * pop / 100))
            kind = 1 if low <= high else 2
        else:
            kind = 2
        out[kind] += 1
        if kind < 2:
            out[3], out[4], out[5] = out[3] + pop, out[4] + low, out[5] + high
    return {(*k, *v) for k, v in found.items()}


def test_bounds_of_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/county_docs.parquet").drop("_id", "ingested_at").distinct()
    rows = docs.select("survey_year", "fips_county", "asd_cases", "population", "prevalence").collect()
    assert {tuple(r) for r in state_hidden_case_bounds(spark, data_dir).collect()} == bounds(rows)


def test_bounds_at_the_edges(spark):
    """Percentages made up for the test: ends that are met exactly, gaps, and unreadable ones."""
    percents = ["0.0", "0", "1.25", " 100 ", "100.05", "100.06", "99999999999", "1.", "-1", None, "0.05", "33.333333333"]
    populations = ["1", "3", "2,000", "20000", "123456789012", "0", None]
    rows = [(f"{i}-{j}", "1001", "*", pop, percent) for i, pop in enumerate(populations) for j, percent in enumerate(percents)]
    docs = spark.createDataFrame(rows, "survey_year string, fips_county string, asd_cases string, population string, prevalence string")
    assert {tuple(r) for r in hidden_case_bounds(docs).collect()} == bounds(rows)
