"""SentencePiece tokens of whole texts, for vocabularies of the merge type.

Neighbouring symbols of a text wait in an agenda ordered by the score of the piece that they
would make; the best pair merges first, the leftmost of equal ones. A text is first cut
wherever no piece holds the two characters side by side, since no merge can cross such a
place. Each different part of an Arrow batch is then merged once. Short parts have their
agendas in common arrays and take a step together; a long part has a heap of its own.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyflow.llm.word_codes import steps, text_bytes

SPACE = "▁"
PAIR_BITS = 22
LONG_PART = 64
NEVER = np.int64(1 << 62)
STEP_BYTES = 1 << 23

# Each byte that is no valid UTF-8 reads as one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A place in a table of 2^22 for two neighbouring code points. Different pairs may share
    one; a text is then cut less often, which changes no result."""
    return (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) >> np.uint32(32 - PAIR_BITS)


class MergeTokenizer:
    """Encodes and decodes like the library does with the same model, without begin or end.

    Symbols are numbers: a piece is its token, and a character that is no piece is its code
    point on top of the size of the vocabulary.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.vocab_size()
        ids = list(range(self.size))
        names, scores = sp.id_to_piece(ids), sp.get_score(ids)
        special = [a or b for a, b in zip(sp.is_control(ids), sp.is_unknown(ids), strict=True)]
        self.bytes = sp.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
        if not all(sp.is_byte(self.bytes)):
            raise ValueError("the model has no pieces for single bytes")
        other = [a or b or c for a, b, c in zip(special, sp.is_byte(ids), sp.is_unused(ids), strict=True)]
        self.pieces = pieces = {names[i]: i for i in ids if not other[i]}
        _, order = np.unique(-np.array(scores), return_inverse=True)
        self.order = order.astype(np.int64)

        points = np.frombuffer("\0".join(pieces).encode("utf-32-le"), np.uint32)
        self.joined = np.zeros(1 << PAIR_BITS, bool)
        self.joined[pair_slots(points[:-1], points[1:])] = True
        self.characters = {ord(name): i for name, i in pieces.items() if len(name) == 1}
        merges = {}
        for name, i in pieces.items():
            for cut in range(1, len(name)):
                left, right = self.symbol(name[:cut]), self.symbol(name[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = i
        self.pairs = np.array(sorted(merges), np.int64)
        self.makes = np.array([merges[pair] for pair in self.pairs.tolist()], np.int64)

        surface = [sp.decode([i]) if special[i] else names[i].replace(SPACE, " ") for i in ids]
        surface = [text.encode() for text in surface]
        for b, i in enumerate(self.bytes):
            surface[i] = bytes([b])
        # from the size of the vocabulary on, each piece as it reads at the start of a text
        opening = [text[1:] if name.startswith(SPACE) else text for name, text in zip(names, surface, strict=True)]
        self.surface = pa.array(surface + opening, pa.binary())

    def symbol(self, text: str) -> int | None:
        found = self.pieces.get(text)
        return found if found is not None or len(text) > 1 else self.size + ord(text)

    def merged(self, symbols: list[int]) -> list[int]:
        """The symbols of one part after all merges, by a heap."""
        agenda, last = [], len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        pairs = dict(zip(self.pairs.tolist(), self.makes.tolist(), strict=True))

        def propose(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            made = pairs.get(pair)
            if made is not None:
                heapq.heappush(agenda, (int(self.order[made]), left, right, pair))

        for i in range(last - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if symbols[left] < 0 or symbols[right] < 0 or symbols[left] << 32 | symbols[right] != pair:
                continue  # one of the two has merged with another since
            symbols[left], symbols[right] = pairs[pair], -1
            after[left] = after[right]
            if after[left] < last:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return [symbol for symbol in symbols if symbol >= 0]

    def merge_together(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of many short parts after all merges, and the part of each."""
        done, place = [], np.arange(len(symbols))

        def agenda(at: np.ndarray) -> None:
            """Set what the pairs that begin at ``at`` make, and their turn."""
            at = at[(at >= 0) & (at < len(symbols))]
            inner = at[at < len(symbols) - 1]
            pair = symbols[inner] << 32 | symbols[inner + 1]
            slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            fits = (self.pairs[slot] == pair) & (owner[inner] == owner[inner + 1])
            turn[at] = NEVER
            made[inner] = self.makes[slot]
            turn[inner[fits]] = self.order[made[inner[fits]]] << 32 | place[inner[fits]]

        made, turn = np.zeros(len(symbols), np.int64), np.full(len(symbols), NEVER)
        agenda(place)
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(turn, first)
            over = np.repeat(best == NEVER, np.diff(first, append=len(symbols)))
            done.append((place[over], symbols[over], owner[over]))
            at = np.searchsorted(place, best[best != NEVER] & 0xFFFFFFFF)
            symbols[at] = made[at]
            keep = ~over
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, owner, place, made, turn = (x[keep] for x in (symbols, owner, place, made, turn))
            agenda(np.concatenate([at - 1, at]))
        place, symbols, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place)
        return symbols[order], owner[order]

    def tokens_of_parts(self, parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the parts, one part after the other, and how many each has."""
        raw, at = text_bytes(parts)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.searchsorted(np.flatnonzero((raw & 0xC0) != 0x80), at)
        different, which = np.unique(points, return_inverse=True)
        symbols = np.array([self.characters.get(c, self.size + c) for c in different.tolist()], np.int64)[which]
        sizes = np.diff(at)
        owner = np.repeat(np.arange(len(parts)), sizes)
        short = (sizes <= LONG_PART)[owner]
        found = [self.merge_together(symbols[short], owner[short])]
        for i in np.flatnonzero(sizes > LONG_PART):
            own = np.array(self.merged(symbols[at[i] : at[i + 1]].tolist()), np.int64)
            found.append((own, np.full(len(own), i)))
        symbols, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        spelt = np.flatnonzero(symbols >= self.size)
        letters = [chr(c - self.size).encode() for c in symbols[spelt].tolist()]
        many = np.ones(len(symbols), np.int64)
        many[spelt] = [len(letter) for letter in letters]
        ends = np.cumsum(many)
        symbols, owner = np.repeat(symbols, many), np.repeat(owner, many)
        for i, letter in zip(spelt.tolist(), letters, strict=True):
            symbols[ends[i] - len(letter) : ends[i]] = [self.bytes[b] for b in letter]
        order = np.argsort(owner, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(owner, minlength=len(parts))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokens of each text of a string array without nulls."""
        normal = pa.array(self.library.normalize(texts.to_pylist()), pa.string())
        raw, at = text_bytes(normal)
        if not len(raw):
            return pa.ListArray.from_arrays(np.zeros(len(texts) + 1, np.int32), pa.array([], pa.int32()))
        begins = np.flatnonzero((raw & 0xC0) != 0x80)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        cut = np.ones(len(points), bool)
        cut[1:] = ~self.joined[pair_slots(points[:-1], points[1:])]
        cut[np.searchsorted(begins, at[:-1][np.diff(at) > 0])] = True
        starts = begins[cut]
        ends = np.append(starts, len(raw)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(raw)).dictionary_encode()
        flat, sizes = self.tokens_of_parts(parts.dictionary)
        which = parts.indices.to_numpy()
        many = sizes[which]
        total = np.concatenate([[0], np.cumsum(many)])
        place = np.arange(total[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - total[:-1], many)
        return pa.ListArray.from_arrays(total[np.searchsorted(starts, at)].astype(np.int32), pa.array(flat[place]))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The text of each list of tokens; the space that encoding puts in front goes."""
        at, flat = tokens.offsets.to_numpy(), tokens.values.to_numpy().copy()
        flat[at[:-1][np.diff(at) > 0]] += len(self.surface) // 2
        joined = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, self.surface.take(pa.array(flat))), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "each_byte") for text in joined.to_pylist()], pa.string())

    def same_as_library(self, texts: pa.Array, tokens: pa.ListArray, decoded: pa.Array) -> pa.Array:
        """For each text, whether the library gives the same tokens and the same text back."""
        expected = self.library.encode(texts.to_pylist(), num_threads=1)
        sizes = np.fromiter(map(len, expected), np.int64, len(expected))
        flat = np.fromiter(chain.from_iterable(expected), np.int32, sizes.sum())
        if np.array_equal(sizes, np.diff(tokens.offsets)) and np.array_equal(flat, tokens.values):
            same = pa.array(np.ones(len(texts), bool))
        else:
            same = pa.array([a == b for a, b in zip(tokens.to_pylist(), expected, strict=True)], pa.bool_())
        back = pa.array(self.library.decode(expected, num_threads=1) if expected else [], pa.string())
        return pc.and_(same, pc.equal(decoded, back))


def merge_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text, and the text that they decode to.

    ``model_path`` names a SentencePiece model of the merge type with byte pieces. The file is
    read where this is called and travels with the tasks. Returns doc_id, tokens, decoded and
    agrees: whether the library encodes and decodes the text alike, told for every text. Null
    counts as the empty text, which has no tokens. Every row gives one row, repeated ones too;
    other columns are ignored, and an empty table gives none.
    """
    with open(model_path, "rb") as file:
        tokenizer = MergeTokenizer(file.read())
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_column].dataType),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
            T.StructField("agrees", T.BooleanType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in steps(text_bytes(batch["text"])[1], STEP_BYTES):
                texts = batch["text"].slice(row, end - row)
                tokens = tokenizer.encode(texts)
                decoded = tokenizer.decode(tokens)
                agrees = tokenizer.same_as_library(texts, tokens, decoded)
                columns = [batch["id"].slice(row, end - row), tokens, decoded, agrees]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    text = F.call_function("make_valid_utf8", F.coalesce(F.col(text_column), F.lit("")))
    return docs.select(F.col(id_column).alias("id"), text.alias("text")).mapInArrow(encode, schema)
