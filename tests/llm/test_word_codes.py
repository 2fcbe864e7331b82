import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from countyflow.llm import golomb
from countyflow.llm.word_codes import WordCoder, shingles, steps

CODER = WordCoder()
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aBé \n\t中", max_size=30)), max_size=8)


@given(TEXTS)
def test_words_have_one_code_each(texts):
    found = [int(c) for words in CODER.words(pa.array(texts, pa.string())) for c in words.codes]
    expected = [w for t in texts for w in (t or "").encode().lower().split()]
    assert len(found) == len(expected)
    assert len(set(zip(found, expected, strict=True))) == len(set(found)) == len(set(expected))


@given(TEXTS, st.integers(1, 4))
def test_shingles_of_each_text(texts, length):
    for words in CODER.words(pa.array(texts, pa.string())):
        codes, at = shingles(words, length)
        for i, text in enumerate(texts[words.first_row : words.first_row + len(at) - 1]):
            own = (text or "").encode().lower().split()
            expected = [tuple(own[j : j + length]) for j in range(max(len(own) - length + 1, min(len(own), 1)))]
            found = codes[at[i] : at[i + 1]]
            assert len(found) == len(expected) and len(set(found.tolist())) == len(set(expected))


def test_steps_take_every_text_once():
    offsets = np.array([0, 5, 5, 100, 101, 102, 102])
    assert list(steps(offsets, 10)) == [(0, 2), (2, 3), (3, 6)]


@given(st.lists(st.integers(0, 2**62)))
def test_golomb_round_trip(values):
    values = np.sort(np.array(values, np.uint64))
    assert (golomb.decode(golomb.encode(values)) == values).all()


def test_golomb_is_small():
    values = np.sort(np.random.default_rng(1).integers(0, 2**48, 50_000)).astype(np.uint64)
    assert len(golomb.encode(values)) < 4.4 * len(values)
