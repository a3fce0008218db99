"""Language identification of texts that may mix several languages."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letter triples are counted in this many hashed slots per language.
SLOTS = 1 << 16
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, languages array<string>"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of every letter; a blank for all other characters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(sys.maxunicode + 1)],
                    np.uint32)


def triples(text: str) -> np.ndarray:
    """Hashed slots of the letter triples of a text, each centred on a letter."""
    letters = _folded()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    middle = np.flatnonzero(letters[1:-1] != 32) + 1
    mixed = (letters[middle - 1] * np.uint32(0x9E3779B1) + letters[middle] * np.uint32(0x85EBCA77)
             + letters[middle + 1] * np.uint32(0xC2B2AE3D))
    return (mixed ^ (mixed >> np.uint32(15))) % SLOTS


def triple_counts(docs: DataFrame) -> DataFrame:
    """(lang, slot, n): how often each language's texts hold each slot."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen = totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                seen += np.bincount(triples(text), minlength=SLOTS)
        for lang, seen in totals.items():
            slots = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": seen[slots]})

    return (docs.select("lang", "text").where("lang is not null and text is not null")
            .mapInPandas(count, "lang string, slot int, n bigint")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")))


class LanguageMixture:
    """Letter-triple likelihoods of each language, and their mixture in one text."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.zeros((SLOTS, len(self.languages)))
        for i, lang in enumerate(self.languages):
            rows = counts[counts["lang"] == lang]
            table[rows["slot"].to_numpy(), i] = rows["n"].to_numpy()
        self.likelihood = ((table + 0.5) / (table.sum(0) + 0.5 * SLOTS)).astype(np.float32)

    @staticmethod
    def _shares(p: np.ndarray, n: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, float]:
        """Expectation-maximisation of the language shares, and the log-likelihood they reach."""
        shares = np.full(p.shape[1], 1 / p.shape[1], np.float32)
        for _ in range(rounds if p.shape[1] > 1 else 0):
            joint = p * shares
            shares = (n / joint.sum(1)) @ joint / n.sum()
        return shares, float(n @ np.log(p @ shares))

    def detect(self, text: str) -> tuple[str, float, list[str]]:
        slots = triples(text)
        if not len(slots) or not self.languages:
            return UNDETERMINED, 0.0, []
        slots, n = np.unique(slots, return_counts=True)
        n, p = n.astype(np.float32), self.likelihood[slots]
        shares, _ = self._shares(p, n)
        order = np.argsort(-shares, kind="stable")
        price = 0.5 * np.log(n.sum()) + 1
        # No language at all: every slot equally likely.
        best, chosen, chosen_shares = -float(n.sum()) * np.log(SLOTS), order[:0], shares[:0]
        main, main_share = order[0], float(shares[order[0]])
        for size in range(1, len(order) + 1):
            some, reached = self._shares(p[:, order[:size]], n)
            if reached - price * size <= best:
                if size > 1:
                    break
                continue
            best, chosen, chosen_shares = reached - price * size, order[:size], some
        if len(chosen):
            main, main_share = chosen[int(np.argmax(chosen_shares))], float(chosen_shares.max())
        return self.languages[main], min(1.0, main_share), [self.languages[i] for i in chosen]


def language_model(docs: DataFrame) -> LanguageMixture:
    """Fit on ``docs`` (lang, text); null languages and texts are left out.

    At most SLOTS numbers per language are fetched, however many texts there are.
    """
    return LanguageMixture(triple_counts(docs).toPandas())


def detect_language(text: Column, model: LanguageMixture) -> Column:
    """A struct of lang_pred, score and languages for each text.

    ``languages`` is the set whose mixture explains the text best after a charge per language; it is
    empty when no learned language explains the letters better than chance.  lang_pred is the largest
    of the set and score its share.  Null texts and texts without letters give 'und' with score 0.
    """
    @F.pandas_udf(RESULT)
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.detect(t) for t in texts], columns=["lang_pred", "score", "languages"])

    return detect(F.coalesce(text, F.lit("")))
