"""SentencePiece-style encoding: the likeliest split of a text into pieces, and back."""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a blank inside pieces.
MARK = "▁"
#: An unknown character costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0
#: About 20 MB of a Python worker, twice: what was not used since the memory was last full is forgotten.
REMEMBERED_SEGMENTS = 100_000
SEGMENTS_AT_ONCE = 20_000
#: Bytes of text that are split together.
BYTES_AT_ONCE = 1 << 20
_SEGMENT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def log_scores(scores: list[float]) -> list[float]:
    """Piece scores as log-probabilities.

    Files of merge type store minus the rank of each piece, whole numbers; by Zipf's law a piece of rank
    r has a probability in proportion to 1 / (r + 1).  Other scores are log-probabilities already.
    """
    if any(s > 0 or s != int(s) for s in scores):
        return list(scores)
    total = math.log(sum(1 / (i + 1) for i in range(len(scores))))
    return [-math.log(1 - s) - total for s in scores]


class DoubleArrayTrie:
    """Prefix search over byte strings in two flat arrays.

    From state s, byte b leads to t = base[s] + b if check[t] == s; value[t] is the number of the
    string that ends there, or -1.
    """

    def __init__(self, strings: list[bytes]):
        order = sorted(range(len(strings)), key=strings.__getitem__)
        self.base, self.check, self.value = [0], [0], [-1]
        # Single children fill the holes that families, which need a pattern of free places, leave behind.
        hole, family, todo = 1, 1, [(0, 0, len(order), 0)]
        while todo:
            state, low, high, depth = todo.pop()
            if low < high and len(strings[order[low]]) == depth:
                self.value[state] = order[low]
                low += 1
            branches: dict[int, list[int]] = {}
            for i in range(low, high):
                branches.setdefault(strings[order[i]][depth], [i, i])[1] = i + 1
            if not branches:
                continue
            place = max(1, (hole if len(branches) == 1 else family) - min(branches))
            self._grow(place + 256)
            while any(self.check[place + b] != -1 for b in branches):
                place += 1
                self._grow(place + 256)
            if len(branches) == 1:
                hole = place + min(branches)
            else:
                family = place + min(branches)
            self.base[state] = place
            for b, (start, end) in branches.items():
                self.check[place + b] = state
                todo.append((place + b, start, end, depth + 1))
        self._grow(max(self.base) + 256)
        self.base, self.check, self.value = (array("i", a) for a in (self.base, self.check, self.value))

    def _grow(self, size: int) -> None:
        if size >= len(self.check):
            more = size + 1
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class UnigramPieces:
    """Viterbi encoder over the normal pieces of a SentencePiece model file."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                         or model.is_unused(i))]
        # Binary fractions add up without rounding, so equal splits have equal scores.
        self.ids = normal
        self.scores = [round(s * 2 ** 20) / 2 ** 20 for s in log_scores([model.get_score(i) for i in normal])]
        self.trie = DoubleArrayTrie([self.pieces[i].encode() for i in normal])
        self.unknown_score = min(self.scores) - UNKNOWN_PENALTY
        # Without pieces that run on into the next word, words can be split one by one.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", self.pieces[i]) for i in normal)
        self.raw = {i: bytes([b]) for b, i in self.bytes.items()} | {
            i: self.pieces[i].replace(MARK, " ").encode() for i in normal}
        self.arrays = (*(np.frombuffer(a, np.int32) for a in (self.trie.base, self.trie.check, self.trie.value)),
                       np.array(self.scores), np.array(normal, np.int32))
        self.memory: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def best_split(self, text: str) -> list[int]:
        """Ids of the split with the highest total score; of equal ones, the one with the longer last piece."""
        raw = text.encode("utf-8", "replace")
        size, scores = len(raw), self.scores
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        best, came, piece = [-math.inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        at = 0
        while at < size:
            byte, so_far, state, i, single = raw[at], best[at], 0, at, False
            width = 1 if byte < 0x80 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
            while i < size:
                to = base[state] + raw[i]
                if check[to] != state:
                    break
                state = to
                i += 1
                number = value[to]
                if number >= 0:
                    if i == at + width:
                        single = True
                    score = so_far + scores[number]
                    if score > best[i]:
                        best[i], came[i], piece[i] = score, at, number
            at += width
            if not single and so_far + self.unknown_score > best[at]:
                best[at], came[at], piece[at] = so_far + self.unknown_score, at - width, -1
        out: list[int] = []
        while at:
            start, number = came[at], piece[at]
            if number >= 0:
                out.append(self.ids[number])
            else:
                out += [self.bytes.get(b, self.unknown) for b in reversed(raw[start:at])] if self.bytes else [self.unknown]
            at = start
        return out[::-1]

    def _split_all(self, segments: list[str]) -> None:
        """Remember the best split of many segments, all searched at once.

        Same result as best_split: every place is a start that walks the trie, then places are settled in
        order of their distance from the segment's begin.
        """
        raws = [s.encode("utf-8", "replace") for s in segments]
        sizes = np.array([len(r) for r in raws])
        raw = np.frombuffer(b"".join(raws), np.uint8)
        # One place more than bytes per segment: the place behind the last byte.
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        inner = np.arange(len(raw)) + np.repeat(np.arange(len(sizes)), sizes)
        text = np.zeros(int((sizes + 1).sum()), np.int64)
        text[inner] = raw
        inside = np.zeros(len(text), bool)
        inside[inner] = True
        start, state, found = inner[(raw & 0xC0) != 0x80], 0, []
        at = start
        while len(at):
            going = inside[at]
            at, start = at[going], start[going]
            state = state[going] if isinstance(state, np.ndarray) else np.zeros(len(at), np.int64)
            to = self.arrays[0][state] + text[at]
            going = self.arrays[1][to] == state
            at, start, state = at[going] + 1, start[going], to[going]
            ends = self.arrays[2][state]
            found.append(np.stack([at[ends >= 0], start[ends >= 0], ends[ends >= 0]]))
        end, start, piece = np.concatenate(found, axis=1)
        depth = end - np.repeat(begins, sizes + 1)[end]
        order = np.lexsort((start, end, depth))
        end, start, piece, depth = end[order], start[order], piece[order], depth[order]
        best, came, chosen = np.full(len(text), -np.inf), np.zeros(len(text), np.int64), np.full(len(text), -1)
        best[begins] = 0
        for low, high in zip(*(np.searchsorted(depth, np.unique(depth), side) for side in ("left", "right"))):
            score = best[start[low:high]] + self.arrays[3][piece[low:high]]
            pick = np.lexsort((start[low:high], -score, end[low:high]))
            pick = pick[np.concatenate([[True], np.diff(end[low:high][pick]) != 0])]
            places = end[low:high][pick]
            best[places], came[places], chosen[places] = score[pick], start[low:high][pick], piece[low:high][pick]
        at = begins + sizes
        covered = np.isfinite(best[at])
        columns, alive = [], np.flatnonzero(covered)
        at = at[alive]
        while len(alive):
            columns.append((alive, chosen[at]))
            at = came[at]
            more = at != begins[alive]
            alive, at = alive[more], at[more]
        owner = np.concatenate([c[0] for c in columns][::-1]) if columns else np.empty(0, np.int64)
        pieces = np.concatenate([c[1] for c in columns][::-1]) if columns else np.empty(0, np.int64)
        order = np.argsort(owner, kind="stable")
        ids = self.arrays[4][pieces[order]].tobytes()
        stops = 4 * np.cumsum(np.bincount(owner, minlength=len(segments)))
        low = 0
        for segment, high, whole in zip(segments, stops.tolist(), covered.tolist()):
            # Segments with characters outside the vocabulary take the plain path.
            self.memory[segment] = ids[low:high] if whole else np.array(self.best_split(segment), np.int32).tobytes()
            low = high

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.memory) >= REMEMBERED_SEGMENTS:
            self.older, self.memory = self.memory, {}
        split = _SEGMENT.findall if self.by_word else lambda marked: [marked]
        parts = [split(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        unknown = {s for row in parts for s in row if s not in self.memory}
        self.memory.update((s, self.older[s]) for s in unknown & self.older.keys())
        new = list(unknown - self.older.keys())
        for i in range(0, len(new), SEGMENTS_AT_ONCE):
            self._split_all(new[i:i + SEGMENTS_AT_ONCE])
        known = self.memory
        ids = [np.frombuffer(b"".join([known[s] for s in row]), np.int32) for row in parts]
        for segment in new:
            if len(segment) >= 64:
                del known[segment]
        return ids

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids) -> str:
        """The text of ids: byte pieces are joined to characters, marks become blanks."""
        text = b"".join([self.raw.get(i, b"") for i in ids]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


_LOADED: dict[int, UnigramPieces] = {}


def unigram_pieces(content: bytes) -> UnigramPieces:
    """The encoder of a model file, kept for the later batches of a Python worker."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = UnigramPieces(content)
    return _LOADED[key]


def encode_texts(docs: DataFrame, content: bytes) -> DataFrame:
    """(doc_id, ids, restored) of every text; ``restored`` tells whether decoding gives the text back.

    A null or empty text has no ids.  A text that holds the mark character itself comes back with a
    blank in its place.  Repeated rows and null ids each give their own row.
    """
    model = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = unigram_pieces(model.value)
        for batch in batches:
            block = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for start, stop in zip(cuts, cuts[1:]):
                rows = batch.slice(start, stop - start)
                texts = rows["text"].to_pylist()
                ids = pieces.encode_all(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                restored = pa.array([pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)], pa.bool_())
                values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(ends, values), restored],
                                                 names=["doc_id", "ids", "restored"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(encode, "doc_id bigint, ids array<int>, restored boolean"))


def decode_pieces(ids: Column, content: bytes) -> Column:
    """The text of an array of piece ids; null stays null."""
    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        pieces = unigram_pieces(content)
        return values.map(lambda v: None if v is None else pieces.decode(v.tolist()))

    return decode(ids)
