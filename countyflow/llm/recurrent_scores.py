"""Log-likelihood of whole documents under a gated recurrent language model.

Spark counts the words of all training texts. The network knows the most frequent ones each
by itself and all others by groups, into which a hash deals them; a word of a group is
predicted by its group and then by its share of the group's counts. Both grow with the number
of different words. Every
partition trains a copy of the network on its own texts, and Spark averages the copies after
each round. A last pass reads every document from its first word to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.gated_network import GatedNetwork, start_parameters, word_classes
from countyflow.llm.staging import staged
from countyflow.llm.word_codes import WordCoder, Words

END = 0
WAITING = 4_000_000


class Vocabulary:
    """The network's entry of each word: 0 is the end of a text, then come the ``own`` most
    frequent words, given by descending count, then ``groups`` (a power of 2) of all others."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, own: int, groups: int):
        order = np.argsort(codes)
        self.codes, self.counts, self.own, self.groups = codes[order], counts[order], own, groups
        self.ranks = order + 1

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's entry of each word, and the word's count or 0 if it isn't listed."""
        group = self.own + 1 + ((words >> np.uint64(32)) & np.uint64(self.groups - 1)).astype(np.int64)
        if not len(self.codes):
            return group, np.zeros(len(words))
        # sorted words are found sooner, as their neighbours' places are still in the cache
        order, at = np.argsort(words), np.empty(len(words), np.int64)
        at[order] = np.minimum(np.searchsorted(self.codes, words[order]), len(self.codes) - 1)
        known = self.codes[at] == words
        return np.where(known & (self.ranks[at] <= self.own), self.ranks[at], group), np.where(known, self.counts[at], 0)


def group_counts(counts: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each group of words, how often they occur and how many they are."""
    group = F.shiftrightunsigned("code", 32).bitwiseAND(F.lit(vocabulary.groups - 1))
    sums = counts.groupBy(group.alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    n, words = np.zeros(vocabulary.groups, np.int64), np.zeros(vocabulary.groups, np.int64)
    n[sums["group"]], words[sums["group"]] = sums["n"], sums["words"]
    single = vocabulary.ranks <= vocabulary.own
    own = ((vocabulary.codes[single] >> np.uint64(32)) & np.uint64(vocabulary.groups - 1)).astype(np.int64)
    np.subtract.at(n, own, vocabulary.counts[single])
    np.subtract.at(words, own, 1)
    return n, words


def with_ends(words: Words, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ranks of the texts one after another, each with its end, and where each begins."""
    at = words.at + np.arange(len(words.at))
    out = np.full(at[-1], END, np.int64)
    out[np.arange(len(ranks)) + words.rows] = ranks
    return out, at


def word_counts(training: DataFrame) -> DataFrame:
    """How often each word code occurs in the column ``text``: ``code``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, parts, waiting = WordCoder(), [], 0

        def sums() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

        for batch in batches:
            for words in coder.words(batch["text"]):
                parts.append(words.codes)
                waiting += len(words.codes)
                if waiting >= WAITING:
                    yield sums()
                    parts, waiting = [], 0
        if waiting:
            yield sums()

    return training.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` words, down to a count that all words with it fit in."""
    level = F.floor(F.log2("n") * 32).cast("int")
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held, lowest = 0, None
    for row in levels:
        held += row["count"]
        if held > most:
            break
        lowest = row["level"]
    return counts.where(level >= lowest) if lowest is not None else counts.limit(0)


def train(training: DataFrame, listed: tuple, parameters: dict, bounds: np.ndarray, rounds: int, rate: float) -> dict:
    """Network parameters after ``rounds`` rounds, which share out the training texts."""
    spark = training.sparkSession
    for number in range(rounds):
        sent = spark.sparkContext.broadcast((listed, parameters, bounds))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            words, start, cuts = sent.value
            known = Vocabulary(*words)
            network, coder, streams, waiting, weight = GatedNetwork({k: v.copy() for k, v in start.items()}, cuts), WordCoder(), [], 0, 0
            for batch in batches:
                for words in coder.words(batch["text"]):
                    streams.append(with_ends(words, known.look_up(words.codes)[0])[0].astype(np.int32))
                    waiting += len(streams[-1])
                    if waiting >= WAITING:
                        network.learn(np.concatenate(streams), rate)
                        streams, waiting, weight = [], 0, weight + waiting
            if waiting:
                network.learn(np.concatenate(streams), rate)
            if weight + waiting:
                for name, value in network.p.items():
                    rows = value.reshape(len(value), -1).astype(np.float64) * (weight + waiting)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.reshape(-1)))
                    columns = [pa.array([name] * len(rows)), pa.array(np.arange(len(rows)), pa.int32()), lists, pa.array(np.full(len(rows), float(weight + waiting)))]
                    yield pa.RecordBatch.from_arrays(columns, ["name", "row", "values", "weight"])

        own = training.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).select("text")
        copies = own.mapInArrow(learn, "name string, row int, values array<double>, weight double")
        width = 3 * parameters["turn"].shape[0]
        sums = copies.groupBy("name", "row").agg(F.sum("weight").alias("weight"), *[F.sum(F.get("values", F.lit(i))).alias(f"v{i}") for i in range(width)])
        table = sums.toPandas()
        if len(table):
            means = table[[f"v{i}" for i in range(width)]].to_numpy() / table[["weight"]].to_numpy()
            parameters = {k: v.copy() for k, v in parameters.items()}
            for name, value in parameters.items():
                own_rows = (table["name"] == name).to_numpy()
                flat = value.reshape(len(value), -1)
                flat[table["row"].to_numpy()[own_rows]] = means[own_rows][:, : flat.shape[1]]
        sent.unpersist()
    return parameters


def recurrent_scores(
    docs: DataFrame,
    training: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    growth: float = 4.0,
    listed_words: int = 200_000,
    units: int = 16,
    rounds: int = 2,
    rate: float = 0.3,
    seed: int = 1,
) -> DataFrame:
    """Score every whole text of ``docs`` by a model of the texts of ``training``.

    Tokens are words after lower-casing A-Z, and one end for each text; null reads as empty.
    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (log10 of the tokens' smoothed shares in training), score (log10 of the network's
    probability of the whole text). The network has ``growth`` times the root of the number of
    different training words as own words, at least as many groups for the others, and a class
    for about each root of all these. ``listed_words`` counts travel to every task, those of other
    words through a join. Without training texts all scores rest on smoothing alone. Every row
    gives one row; rows that repeat an id must repeat the text. Other columns are ignored.
    """
    spark = docs.sparkSession
    lessons = training.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = staged(word_counts(lessons), "word-counts")
    ends = lessons.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    tokens, distinct = totals.n + ends, totals.words + (ends > 0)
    listed = most_frequent(counts, listed_words).toPandas().sort_values(["n", "code"], ascending=[False, True])
    codes, n = listed["code"].to_numpy(np.int64).view(np.uint64), listed["n"].to_numpy(np.int64)
    own = min(len(n), int(np.ceil(growth * np.sqrt(totals.words))))
    vocabulary = codes, n, own, 1 << int(np.ceil(np.log2(max(own, 1))))
    group_n, group_words = group_counts(counts, Vocabulary(*vocabulary))
    group_total = group_n + 0.1 * (group_words + 1)
    shares = np.concatenate([[ends + 0.1], n[:own], group_total])
    bounds = np.unique(np.concatenate([[0], 1 + word_classes(shares[1:], int(np.ceil(np.sqrt(len(shares)))))]))
    start = start_parameters(shares, bounds, units, seed)
    # to learn, the network needs no counts of words that it knows by group
    parameters = train(lessons, (codes[:own], n[:own], own, vocabulary[3]), start, bounds, rounds, rate)
    base_total, group_logs = tokens + 0.1 * (distinct + 1), np.log10(group_total)
    sent = spark.sparkContext.broadcast((vocabulary, parameters, bounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_listed, values, cuts = sent.value
        known = Vocabulary(*words_listed)
        network, coder = GatedNetwork(values, cuts), WordCoder()

        def scored(waiting: list[tuple]) -> pa.RecordBatch:
            lengths = np.concatenate([x[1] for x in waiting])
            likely = network.score(np.concatenate([x[0] for x in waiting]), np.concatenate([[0], np.cumsum(lengths)])) / np.log(10)
            join = lambda i: np.concatenate([x[i] for x in waiting])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(join(5))]), pa.int32()), pa.array(join(6).view(np.int64)))
            columns = [pa.concat_arrays([x[7] for x in waiting]), pa.array(lengths), *[pa.array(x) for x in (join(2), join(3), likely + join(4))], lists]
            return pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base", "model", "rare"])

        waiting, size = [], 0
        for batch in batches:
            for words in coder.words(batch["text"]):
                ranks, n = known.look_up(words.codes)
                stream, at = with_ends(words, ranks)
                found, rows, texts, grouped = n > 0, words.rows, len(at) - 1, ranks > known.own
                logs = np.log10(np.maximum(n, 1) + 0.1)
                add = lambda chosen, x=None, r=rows, t=texts: np.bincount(r[chosen], None if x is None else x[chosen], t)
                end = np.log10((ends if ends else 0) + 0.1)
                waiting.append(
                    (
                        stream.astype(np.int32),
                        np.diff(at),
                        add(found).astype(np.int64) + (ends > 0),
                        add(found, logs) + end - np.diff(at) * np.log10(base_total),
                        add(found & grouped, logs) - add(grouped, group_logs[np.maximum(ranks - known.own - 1, 0)]),
                        add(~found).astype(np.int64),
                        words.codes[~found],
                        batch["id"].slice(words.first_row, texts),
                    )
                )
                size += len(stream)
                if size >= WAITING:
                    yield scored(waiting)
                    waiting, size = [], 0
        if waiting:
            yield scored(waiting)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scored = staged(texts.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base double, model double, rare array<long>"), "scored")
    rare = scored.dropDuplicates(["id"]).select("id", F.explode("rare").alias("code")).join(counts, "code", "left")
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.1)
    sums = rare.groupBy(F.col("id").alias("of")).agg(F.count("n").alias("more"), F.sum(log).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(sums, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
