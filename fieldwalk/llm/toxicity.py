"""Toxicity of texts: a learned lexicon, tolerant of misspellings, read in context."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.texts import staged

#: Labelled texts used for training at most.
TRAINING_BOUND = 20_000
#: Words on either side of a hit that may keep it company; a quotation spans twice as many.
CONTEXT_WORDS = 8
#: Terms of this length or longer are also found with one letter changed, added, lost or swapped.
FUZZY_LENGTH = 5
REMEMBERED_WORDS = 200_000
#: Quotation marks and the marks that close them.
_QUOTES = {'"': {'"'}, "“": {"”"}, "„": {"“", "”"}, "«": {"»"}, "‹": {"›"}, "'": {"'"}, "‘": {"’"}}
_EDGES = re.compile(r"^\W+|\W+$")


def quotations(words: list[str]) -> list[tuple[int, int]]:
    """First and last word of every quotation; a mark is closed by its own counterpart, not far on."""
    out, last = [], -1
    for start in [i for i, word in enumerate(words) if word[0] in _QUOTES]:
        if start <= last:
            continue
        closing = _QUOTES[words[start][0]]
        for at in range(start, min(len(words), start + 2 * CONTEXT_WORDS + 1)):
            word = words[at].rstrip(".,;:!?")
            if word[-1:] in closing and (at > start or len(word) > 1):
                out.append((start, at))
                last = at
                break
    return out


class LexiconTrie:
    """Terms as a trie, searched by running a Levenshtein automaton of the text word along it.

    One edit leaves the letters before the middle one of a term or those behind it whole.  The search thus begins
    behind the first half in a trie of the terms, or before the second half in a trie of their reversals.
    """

    def __init__(self, terms: list[str]):
        self.terms = set(terms)
        fuzzy = [t for t in self.terms if len(t) >= FUZZY_LENGTH]
        onward, backward = self._halves(fuzzy, 0), self._halves([t[::-1] for t in fuzzy], 1)
        lengths = {n + more for n in onward for more in (-1, 0, 1)}
        #: For each length of a text word, the halves of terms at most one letter longer or shorter.
        self.halves = {size: [(n // 2, onward[n], (n - 1) // 2, backward[n])
                              for n in (size - 1, size, size + 1) if n in onward] for size in lengths}

    @staticmethod
    def _halves(terms: list[str], less: int) -> dict[int, dict[str, dict]]:
        """By length of the term, its first half and the node of the trie to which that leads."""
        root: dict = {}
        halves: dict[int, dict[str, dict]] = {}
        for term in terms:
            node, half = root, (len(term) - less) // 2
            for i, letter in enumerate(term, 1):
                node = node.setdefault(letter, {})
                if i == half:
                    halves.setdefault(len(term), {})[term[:half]] = node
            node[""] = {}
        return halves

    def near(self, word: str) -> bool:
        """Whether a term lies within one edit of ``word``: a letter changed, added, lost or swapped."""
        for head, onward, tail, backward in self.halves.get(len(word), ()):
            node = onward.get(word[:head])
            if node is not None and self._ends(node, word[head:]):
                return True
            node = backward.get(word[:-tail - 1:-1])
            if node is not None and self._ends(node, word[-tail - 1::-1]):
                return True
        return False

    @staticmethod
    def _ends(node: dict, rest: str) -> bool:
        """Whether a term ends below ``node`` within one edit of ``rest``."""
        # Bit i of a state set: i letters are read, without an edit (exact), with one (edited),
        # or with letters i and i + 1 begun in reverse order (swapping).
        size = len(rest)
        at: dict[str, int] = {}
        for i, letter in enumerate(rest):
            at[letter] = at.get(letter, 0) | 1 << i
        todo = [(node, 1, 3, 0)]
        while todo:
            node, exact, edited, swapping = todo.pop()
            for letter, child in node.items():
                if letter == "":
                    if (exact | edited) >> size & 1:
                        return True
                    continue
                places = at.get(letter, 0)
                kept = (exact & places) << 1
                now = (edited & places) << 1 | exact | exact << 1 | kept << 1 | (swapping & places) << 2
                now &= (2 << size) - 1
                if kept or now:
                    todo.append((child, kept, now, exact & places >> 1))
        return False


class ToxicityModel:
    """Lexicon, ordinary words that merely resemble it, and the weights of the context features."""

    def __init__(self, terms: list[str], ordinary: set[str] = frozenset(), weights=None):
        self.trie, self.ordinary = LexiconTrie(terms), set(ordinary)
        self.weights = np.array(weights) if weights is not None else np.array([-3.0, 4.0, 1.0, 2.0, 1.0])
        self.memory: dict[str, int] = {}

    def __getstate__(self):
        return self.__dict__ | {"memory": {}}

    def _kind(self, raw: str) -> int:
        """0: no hit, 1: a term, 2: a misspelled term."""
        word = raw.lower()
        if not word.isalnum():
            word = _EDGES.sub("", word)
        kind = 1 if word in self.trie.terms else 2 if word not in self.ordinary and self.trie.near(word) else 0
        if len(raw) < 64:
            if len(self.memory) >= REMEMBERED_WORDS:
                self.memory.clear()
            self.memory[raw] = kind
        return kind

    def hits(self, text: str) -> list[tuple[int, int, bool, bool]]:
        """(word number, kind, quoted, in company) of every hit."""
        words, known = text.split(), self.memory
        kinds = [known[w] if w in known else self._kind(w) for w in words]
        if not any(kinds):
            return []
        at = [i for i, kind in enumerate(kinds) if kind]
        quotes, out = quotations(words), []
        for n, i in enumerate(at):
            quoted = any(start <= i <= end for start, end in quotes)
            company = (n > 0 and i - at[n - 1] <= CONTEXT_WORDS
                       or n + 1 < len(at) and at[n + 1] - i <= CONTEXT_WORDS)
            out.append((i, kinds[i], quoted, company))
        return out

    def features(self, text: str) -> list[float]:
        hits = self.hits(text)
        plain = sum(kind == 1 and not quoted for _, kind, quoted, _ in hits)
        quoted = sum(kind == 1 and quoted for _, kind, quoted, _ in hits)
        fuzzy = sum(kind == 2 and not quoted for _, kind, quoted, _ in hits)
        company = sum(c and not q for _, _, q, c in hits)
        return [1.0, math.log1p(plain), math.log1p(quoted), math.log1p(fuzzy), math.log1p(company)]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.weights @ self.features(text))))))


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps; hits never speak for a clean text."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, x.T @ (y - p) - ridge * w), -4, 4)
        w[1:] = np.maximum(w[1:], 0)
    return w


def _term_evidence(texts: DataFrame) -> DataFrame:
    """Per word: toxic texts that hold it, clean ones that do so outside quotations, and distinct words before it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean, contexts = Counter(), Counter(), set()
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                raw = text.lower().split()
                words = [_EDGES.sub("", w) for w in raw]
                if label:
                    toxic.update(set(words))
                    contexts.update(zip(words, ["", *words]))
                else:  # a clean text may quote an insult
                    quoted = {i for start, end in quotations(raw) for i in range(start, end + 1)}
                    clean.update({w for i, w in enumerate(words) if i not in quoted})
        yield pd.DataFrame([(w, None, n, 0) for w, n in toxic.items()] + [(w, None, 0, n) for w, n in clean.items()]
                           + [(w, before, 0, 0) for w, before in contexts],
                           columns=["word", "before", "toxic", "clean"])

    rows = texts.mapInPandas(count, "word string, before string, toxic bigint, clean bigint")
    return (rows.groupBy("word", "before").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                 F.count("before").alias("contexts")))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from texts (text, label 0/1), at most about TRAINING_BOUND of them.

    A term is a word frequent in toxic texts and nearly absent from clean ones that follows many
    different words: a word repeated by copies of one text always follows the same one.  Ordinary
    words are those of clean texts within one edit of a term.  Without toxic texts the lexicon is
    empty and every score is low.
    """
    texts = staged(labelled.select(F.coalesce("text", F.lit("")).alias("text"), "label")
                   .repartition(labelled.sparkSession.sparkContext.defaultParallelism), "labelled-texts")
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    evidence = staged(_term_evidence(texts), "term-evidence")
    # So many toxic texts, and no others, hold less than one of the candidates by chance.
    candidates = evidence.where("toxic > 1").count() + 1
    least = max(2, toxic // 500, math.ceil(math.log(candidates) / math.log(1 + clean / toxic)))
    share = F.col("toxic") / toxic / (F.col("toxic") / toxic + F.col("clean") / clean)
    terms = evidence.where((F.col("toxic") >= least) & (F.col("contexts") >= F.greatest(F.lit(2), F.col("toxic") * 0.15))
                           & (F.length("word") >= 3) & (share >= 0.97))
    model = ToxicityModel(sorted(r["word"] for r in terms.select("word").collect()))

    @F.pandas_udf("boolean")
    def resembles(words: pd.Series) -> pd.Series:
        return words.map(lambda w: w not in model.trie.terms and model.trie.near(w))

    ordinary = evidence.where("clean > 0").select("word").where(resembles("word")).collect()
    model.ordinary = {r["word"] for r in ordinary}

    @F.pandas_udf("array<double>")
    def features(values: pd.Series) -> pd.Series:
        return values.map(model.features)

    rows = texts.select("label", features("text").alias("x")).toPandas()
    if rows["label"].nunique() > 1:
        model.weights = _fit_weights(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(float))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is abusive, 0 to 1; null and empty texts score as having no hit."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return score(F.coalesce(text, F.lit("")))
