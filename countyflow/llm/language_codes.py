"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit, a binary classifier over byte
trigrams tells the languages of one side from those of the other. A text gets the language
whose codeword is nearest to the classifiers' answers, each weighed by how well it separates
that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.word_codes import text_bytes

BUCKETS = 1 << 13
STEP = 1 << 20
UNKNOWN = "und"


def trigram_counts(text: np.ndarray) -> np.ndarray:
    """Hashed trigram counts of a whole text; ASCII other than letters reads as a space."""
    plain = np.arange(256, dtype=np.uint32)
    plain[65:91] += 32
    plain[:65] = plain[91:97] = plain[123:128] = 32
    counts = np.zeros(BUCKETS)
    for at in range(0, max(len(text), 1), STEP):
        part = plain[text[max(at - 2, 0) : at + STEP]]
        edges = [32] * (at == 0), [32] * (at + STEP >= len(text))
        part = np.concatenate([np.array(edges[0], np.uint32), part, np.array(edges[1], np.uint32)])
        grams = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each language: all splits in two for up to six languages, else
    random balanced ones, 15 for each doubling of their number."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, width = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(languages)))
    half = np.where(np.arange(languages) % 2, 1, -1)
    return np.stack([rng.permutation(half) for _ in range(width)], axis=1)


@dataclass
class LanguageCodes:
    """Fitted classifiers: ``weights`` has a column for each bit of the codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """The weighed loss of each language's codeword for one text."""
        margins = counts @ self.weights / max(counts.sum(), 1)
        return (self.trust * np.log1p(np.exp(-4 * self.codes * margins))).sum(axis=1)


def fit_language_codes(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageCodes:
    """Learn from all labelled texts; rows without a text or language are left out.

    Spark counts the trigrams of each language; the driver gets one table of hashed counts
    for each language, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            raw, at = text_bytes(batch["text"])
            for i, language in enumerate(batch["language"].to_pylist()):
                counts = trigram_counts(raw[at[i] : at[i + 1]])
                seen[language] = seen[language] + counts if language in seen else counts
        for language, counts in seen.items():
            bucket = np.flatnonzero(counts)
            columns = [pa.array([language] * len(bucket), pa.string()), pa.array(bucket, pa.int32()), pa.array(counts[bucket], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "n"])

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    totals = rows.mapInArrow(count, "language string, bucket int, n double").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = totals.groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("language").collect()
    if not found:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    shares = np.full((len(found), BUCKETS), 0.5)
    for i, row in enumerate(found):
        for bucket, n in row.counts:
            shares[i, bucket] += n
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(found))
    sides = [np.stack([shares[codes[:, b] == side].mean(axis=0) for b in range(codes.shape[1])], axis=1) if codes.size else np.ones((BUCKETS, 0)) for side in (1, -1)]
    weights = np.log(sides[0]) - np.log(sides[1])
    expected = np.maximum(codes * (shares @ weights), 1e-6)
    weights = weights / expected.mean(axis=0) if codes.size else weights
    trust = expected / expected.sum(axis=1, keepdims=True) if codes.size else expected
    return LanguageCodes([r.language for r in found], codes, weights, trust)


def identify_languages(
    docs: DataFrame, model: LanguageCodes, text_column: str = "text", id_column: str = "doc_id", ambiguous_below: float = 0.05
) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, runner_up, ambiguous.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model knows no language. ``score`` is the share of the nearest codeword among all;
    ``ambiguous`` says that the next one is nearer than ``ambiguous_below`` in loss. Every row
    gives one row; other columns are ignored.
    """
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    wanted = docs.select(F.col(id_column).alias("doc_id"), F.when(letters, F.col(text_column)).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch["text"])
            out = []
            for i, known in enumerate(batch["text"].is_valid().to_pylist()):
                if not known or not model.languages:
                    out.append((UNKNOWN, 0.0, None, False))
                    continue
                losses = model.losses(trigram_counts(raw[at[i] : at[i + 1]]))
                near = np.argsort(losses, kind="stable")
                shares = np.exp(-8 * (losses - losses[near[0]]))
                other = model.languages[near[1]] if len(near) > 1 else None
                close = len(near) > 1 and losses[near[1]] - losses[near[0]] < ambiguous_below
                out.append((model.languages[near[0]], float(1 / shares.sum()), other, bool(close)))
            names, scores, others, close = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(others, pa.string()), pa.array(close, pa.bool_())],
                ["doc_id", "lang_pred", "score", "runner_up", "ambiguous"],
            )

    kind = wanted.schema["doc_id"].dataType.simpleString()
    return wanted.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, runner_up string, ambiguous boolean")
