"""The shortest edit script between two lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F


def common_pairs(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Positions of as many equal entries of both lists as can pair in order.

    Of several such choices, the one whose first pair is least, then whose second is, and so on.
    Time and memory grow with the product of the lengths after their common start.
    """
    same = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
    pairs, old, new = [(i, i) for i in range(same)], old[same:], new[same:]
    codes = {name: i for i, name in enumerate(dict.fromkeys([*old, *new]))}
    a, b = np.array([codes[x] for x in old], int), np.array([codes[x] for x in new], int)
    # most[i, j]: how many entries pair from old[i] and new[j] on
    most = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        best = np.maximum(most[i + 1, :-1], np.where(b == a[i], most[i + 1, 1:] + 1, 0))
        most[i, :-1] = np.maximum.accumulate(best[::-1])[::-1]
    j = 0
    for i in range(len(a)):
        if most[i, j] == 0:
            break
        found = np.flatnonzero(b[j:] == a[i])
        if len(found) and most[i + 1, j + found[0] + 1] + 1 == most[i, j]:
            j += int(found[0]) + 1
            pairs.append((same + i, same + j - 1))
    return pairs


def _make_paired():
    @F.pandas_udf("array<struct<old: int, new: int>>")
    def paired(old: pd.Series, new: pd.Series) -> pd.Series:
        def steps(a: list[str], b: list[str]) -> list[dict]:
            pairs = common_pairs(list(a), list(b))
            gone = set(range(len(a))) - {i for i, _ in pairs}
            come = set(range(len(b))) - {j for _, j in pairs}
            found = [*pairs, *[(i, None) for i in sorted(gone)], *[(None, j) for j in sorted(come)]]
            return [{"old": i, "new": j} for i, j in found]

        return pd.Series([steps(a, b) for a, b in zip(old, new)], dtype=object)

    return paired


def paired(old: F.Column, new: F.Column) -> F.Column:
    """Positions (old, new) of the entries of two text arrays: paired, or null on one side."""
    return _make_paired()(old, new)
