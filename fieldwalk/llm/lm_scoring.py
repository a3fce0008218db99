"""Log-probabilities of texts under a smoothed n-gram model, walked as a weighted automaton.

The state is the last word; arcs lead over the pairs that training texts hold at least twice, at any
size of the corpus, and failure arcs to the single words.  Counts of words and pairs may outgrow any one
machine, so each block of documents gets those of its own words and pairs.  All words that training
texts lack are one event.

Most words and pairs of a corpus are rare, so a row for each would cost far more than the texts.  Blocks
send them as packed arrays of 64-bit hashes, dealt by hash to buckets that add up their counts and answer
in the same order.  Among a billion pairs, two share a hash with a probability of about 3 %.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.texts import staged, words
from fieldwalk.session import spread

#: Characters per block of documents that one task scores at a time.
BLOCK_CHARACTERS = 8_000_000
#: The token that ends every text; also the state in which a text begins.  Number 0 in every block.
END = b"\n"
#: Occurrences in training texts from which a pair has an arc.
PAIR_OCCURRENCES = 2
DISCOUNT = 0.5
#: Counts are added up in so many buckets at least, and in one for so many blocks.
LEAST_BUCKETS, BLOCKS_PER_BUCKET = 64, 8

_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("learn", "?"), ("tokens", "<i4")])
_BLOCK = "block bigint, learned bigint, words binary, tokens binary, documents binary"


def _packed(numbers: np.ndarray, level: int = 1) -> bytes:
    """The lowest bytes of all numbers, then the next ones: the high ones are mostly zero and compress well."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), level)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class Block:
    """The documents of a block as numbers of its words, and its distinct pairs of neighbours."""

    def __init__(self, row):
        text = zlib.decompress(row.words)
        self.words = np.array([END, *text.split(b" ")] if text else [END], object)
        self.documents = np.frombuffer(row.documents, _DOCUMENT)
        self.tokens = _unpacked(row.tokens, "<i4")
        self.learn = np.repeat(self.documents["learn"], self.documents["tokens"])
        # Every text ends with END, which is thus also what comes before the first word of the next.
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]]).astype(np.int64)
        pairs, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(pairs, len(self.words))
        self.pair_counts = np.bincount(self.pair[self.learn], minlength=len(pairs))
        self.word_keys = pd.util.hash_array(self.words, categorize=False)
        self.pair_keys = self.word_keys[self.first] * np.uint64(0xC2B2AE3D27D4EB4F) + self.word_keys[self.second]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the words of the texts, block by block."""
    names = count(TaskContext.get().partitionId() << 32)

    def fresh():
        numbers = defaultdict(count().__next__)
        return numbers, numbers[END], [], []

    def block() -> pd.DataFrame:
        docs = np.array(documents, _DOCUMENT)
        return pd.DataFrame({"block": [next(names)], "learned": [docs["tokens"][docs["learn"]].sum(dtype=np.int64)],
                             "words": [zlib.compress(b" ".join(list(numbers)[1:]), 1)],
                             "tokens": [_packed(np.concatenate(tokens))],
                             "documents": [docs.tobytes()]})

    (numbers, end, tokens, documents), characters = fresh(), 0
    for batch in batches:
        for doc_id, has_id, learn, text in zip(batch["doc_id"], batch["has_id"], batch["learn"], batch["text"]):
            tokens.append(np.array([*map(numbers.__getitem__, words(text)), end], "<i4"))
            documents.append((doc_id, has_id, learn, len(tokens[-1])))
            characters += len(text)
            if characters >= BLOCK_CHARACTERS:
                yield block()
                (numbers, end, tokens, documents), characters = fresh(), 0
    if documents:
        yield block()


def _added_up(least: int):
    def add(group: pd.DataFrame) -> pd.DataFrame:
        """Sums over all blocks for the keys of each block, 0 where the first is below ``least``.

        A last row of each answer marks the keys for which this block answers, one block for each key.
        """
        keys = [np.cumsum(_unpacked(gaps, "<u8")) for gaps in group["gaps"]]
        counts = np.concatenate([_unpacked(c, "<i8").reshape(-1, len(k)) for c, k in zip(group["counts"], keys)], axis=1)
        _, first, key = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.zeros((len(counts) + 1, len(key)), np.int64)
        for row, values in zip(sums, counts):
            row[:] = np.bincount(key, values)[key]
        sums[-1, first] = 1
        sums *= sums[0] >= least
        parts = np.split(sums, np.cumsum([len(k) for k in keys])[:-1], axis=1)
        return pd.DataFrame({"block": group["block"], "bucket": group["bucket"], "kinds": [p[-1].sum() for p in parts],
                             "sums": [_packed(np.ascontiguousarray(p).ravel()) for p in parts]})

    return add


def _sums(blocks: DataFrame, counted: Callable, least: int, buckets: int) -> DataFrame:
    """Add up over all blocks what ``counted`` gives for the rows of ``blocks``: keys and rows of counts.

    Returns (block, kinds, sums): the keys the block answers for, and what `_in_order` reads.
    """
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, counts = counted(row)
                order = np.argsort(keys)
                keys, counts = keys[order], np.array(counts, "<i8")[:, order]
                ends = [*np.searchsorted(keys, bounds), len(keys)]
                # The gaps between hashes are as good as random, so they are stored as they are.
                parts = [(row.block, i, _packed(np.diff(keys[a:b], prepend=np.uint64(0)), 0), _packed(counts[:, a:b].ravel()))
                         for i, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
                yield pd.DataFrame(parts, columns=["block", "bucket", "gaps", "counts"])

    return (blocks.mapInPandas(send, "block bigint, bucket int, gaps binary, counts binary")
            .groupBy("bucket").applyInPandas(_added_up(least), "block bigint, bucket int, kinds bigint, sums binary")
            .groupBy("block").agg(F.sum("kinds").alias("kinds"),
                                  F.sort_array(F.collect_list(F.struct("bucket", "sums")))["sums"].alias("sums")))


def _in_order(keys: np.ndarray, sums: list[bytes], rows: int) -> np.ndarray:
    """The sums for the keys of a block, in the order of ``keys``."""
    out = np.empty((rows, len(keys)), np.int64)
    out[:, np.argsort(keys)] = np.concatenate([_unpacked(s, "<i8").reshape(rows, -1) for s in sums], axis=1)
    return out


def _pair_counts(row):
    block = Block(row)
    return block.pair_keys, [block.pair_counts]


def _word_counts(row):
    """Occurrences of the words in training texts, those that an arc follows, and arcs."""
    block = Block(row)
    size = len(block.words)
    arcs, answers = _in_order(block.pair_keys, row.pairs, 2)
    return block.word_keys, [np.bincount(block.tokens[block.learn], minlength=size),
                             np.bincount(block.first, block.pair_counts * (arcs > 0), size),
                             np.bincount(block.first, answers, size)]


def _scores(tokens: int, types: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row)
                n, followed, leaving, _ = _in_order(block.word_keys, row.sums, 4)
                base = np.log10((n + 0.1) / (tokens + 0.1 * (types + 1)))
                # What the discount takes from known words is left to the unknown.
                single = np.where(n > 0, n - DISCOUNT, DISCOUNT * types) / tokens if tokens else np.ones(len(n))
                # What it takes from the arcs of a word, and pairs without an arc, go to the failure arc.
                failure = np.where(n > 0, (n - followed + DISCOUNT * leaving) / np.maximum(n, 1), 1)
                arcs = _in_order(block.pair_keys, row.pairs, 2)[0]
                pair = np.where(arcs > 0, arcs - DISCOUNT, 0) / np.maximum(n[block.first], 1)
                model = np.log10(pair + failure[block.first] * single[block.second])
                docs = block.documents
                starts = np.cumsum(docs["tokens"]) - docs["tokens"]
                yield pd.DataFrame({
                    "doc_id": pd.Series(docs["doc_id"], dtype="Int64").where(docs["has_id"]),
                    "n_tokens": docs["tokens"].astype(np.int64),
                    "n_known": np.add.reduceat((n > 0).astype(np.int64)[block.tokens], starts),
                    "base_score": np.add.reduceat(base[block.tokens], starts),
                    "score": np.add.reduceat(model[block.pair], starts)})

    return score


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all texts under a model learned from the rows of ``docs`` (doc_id, text) that ``training`` selects.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), scores as log10 probabilities:
    base_score of smoothed single words, score of the model.  A text is its words and one end token.  Null texts are
    empty; repeated rows and null ids each give their own row; without training rows all words are
    unknown, with probability 1.
    """
    doc_id = F.col("doc_id").cast("bigint")
    rows = spread(docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("has_id"),
                              F.coalesce(training, F.lit(False)).alias("learn"),
                              F.coalesce("text", F.lit("")).alias("text")))
    blocks = staged(rows.mapInPandas(_blocks, _BLOCK), "word-blocks")
    n_blocks, tokens = blocks.agg(F.count("*"), F.coalesce(F.sum("learned"), F.lit(0))).head()
    buckets = max(LEAST_BUCKETS, n_blocks // BLOCKS_PER_BUCKET)
    pairs = _sums(blocks, _pair_counts, PAIR_OCCURRENCES, buckets).select("block", F.col("sums").alias("pairs"))
    blocks = staged(blocks.join(pairs, "block"), "pair-blocks")
    known = staged(_sums(blocks, _word_counts, 1, buckets), "word-counts")
    types = known.agg(F.coalesce(F.sum("kinds"), F.lit(0))).head()[0]
    scored = blocks.join(known, "block").mapInPandas(
        _scores(tokens, types), "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                         "base_score", "score")
