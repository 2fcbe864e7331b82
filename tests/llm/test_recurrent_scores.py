"""The recurrent language model on small made-up corpora."""

import tracemalloc

import numpy as np
import pytest

from countyflow.llm.gated_network import GatedNetwork, start_parameters
from countyflow.llm.recurrent_scores import recurrent_scores


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_probabilities_of_all_words_add_up(spark):
    """Before training, the words of the corpus and the end share all but what unseen words get."""
    rng = np.random.default_rng(1)
    lessons = table(spark, [" ".join(f"w{int(i)}" for i in rng.zipf(1.3, 60) % 400) for _ in range(50)])
    words = sorted({w for r in lessons.collect() for w in r.text.split()})
    rows = recurrent_scores(table(spark, ["", *words, "unseen"]), lessons, growth=1.0, rounds=0).orderBy("doc_id").collect()
    end = 10 ** rows[0].score
    shares = np.array([10**r.score for r in rows[1:-1]]) / end
    assert 0.98 < end + shares.sum() < 1
    assert 0 < 10 ** rows[-1].score / end < shares.min()
    assert [r.n_known for r in rows] == [1, *[2] * len(words), 1]


@pytest.mark.parametrize("growth", [4.0, 1.0])
def test_training_tells_word_order(spark, growth):
    """Texts count upwards through a ring of words; the same words downwards must score less, also
    where most words are known by group only."""
    ring = [f"w{i}" for i in range(40)]
    upwards = [" ".join(ring[(start + i) % 40] for i in range(80)) for start in range(40)]
    lessons = table(spark, upwards * 25)
    up, down = recurrent_scores(table(spark, [upwards[3], " ".join(reversed(upwards[3].split()))]), lessons, growth=growth).orderBy("doc_id").collect()
    assert up.base_score == pytest.approx(down.base_score)
    assert up.score > up.base_score and up.score > down.score


def test_word_shares_are_those_of_the_class_and_within_it():
    """Words of all classes in any order, beside plain softmaxes of one state at a time."""
    rng = np.random.default_rng(2)
    bounds = np.array([0, 1, 4, 9, 20])
    parameters = start_parameters(np.arange(20.0, 0, -1), bounds, 3, 1)
    parameters |= {k: rng.normal(size=parameters[k].shape).astype(np.float32) for k in ("class", "word")}
    states, words = rng.normal(size=(60, 3)).astype(np.float32), rng.integers(0, 20, 60)

    def log_share(state, word):
        k = np.searchsorted(bounds, word, "right") - 1
        parts = [("class", slice(None), k), ("word", slice(bounds[k], bounds[k + 1]), word - bounds[k])]
        scores = [(parameters[name][among] @ state + parameters[f"{name}_share"][among], at) for name, among, at in parts]
        return sum(x[at] - np.log(np.exp(x).sum()) for x, at in scores)

    slopes = {}
    found, back = GatedNetwork(parameters, bounds).log_shares(states, words, slopes)
    assert found == pytest.approx([log_share(s, w) for s, w in zip(states, words)], abs=1e-4)
    nudge = np.array([0.01, 0, 0])
    steps = [(log_share(s - nudge, w) - log_share(s + nudge, w)) / 0.02 for s, w in zip(states, words)]
    assert back[:, 0] == pytest.approx(steps, abs=1e-2)
    assert slopes["class_share"].sum() == pytest.approx(0, abs=1e-4)


def test_softmaxes_over_many_states_take_little_memory():
    """However many texts meet words of one class, only a block of their scores exists at a time."""
    rng = np.random.default_rng(3)
    parameters = start_parameters(np.arange(401.0, 0, -1), np.array([0, 1, 401]), 3, 1)
    parameters["word"] = rng.normal(size=(401, 3)).astype(np.float32)
    states, words = rng.uniform(-1, 1, (40_000, 3)).astype(np.float32), rng.integers(1, 401, 40_000)
    network = GatedNetwork(parameters, np.array([0, 1, 401]))
    tracemalloc.start()
    found, _ = network.log_shares(states, words, {})
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40_000 * 401 * 4 / 4
    some = np.arange(0, 40_000, 97)
    scores = states[some].astype(float) @ parameters["word"][1:].T + parameters["word_share"][1:]
    shares = scores[np.arange(len(some)), words[some] - 1] - np.log(np.exp(scores).sum(axis=1))
    of_class = parameters["class_share"][1] - np.log(np.exp(parameters["class_share"].astype(float)).sum())
    assert found[some] == pytest.approx(shares + of_class, abs=1e-4)


def test_very_steep_scores_stay_finite():
    """A score counts as 60 at most, so that its exponential is still a number."""
    parameters = start_parameters(np.ones(4), np.array([0, 1, 4]), 1, 1)
    parameters["word"] = np.array([[0], [500], [0], [0]], np.float32)
    slopes = {}
    found, back = GatedNetwork(parameters, np.array([0, 1, 4])).log_shares(np.ones((2, 1), np.float32), np.array([1, 2]), slopes)
    other = parameters["word_share"][2] - 60
    assert found == pytest.approx(parameters["class_share"][1] + np.array([0, other]), abs=1e-3)
    assert np.isfinite(back).all() and all(np.isfinite(x).all() for x in slopes.values())
