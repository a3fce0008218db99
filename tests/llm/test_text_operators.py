"""Operators on texts, compared with plain versions on small made-up rows, odd ones included."""

import math
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldwalk.llm import jobs, language_id, quality_gam, toxicity
from fieldwalk.llm.hilbert import hilbert_keys
from fieldwalk.llm.lm_scoring import score_texts
from fieldwalk.llm.near_duplicates import link_near_duplicates
from fieldwalk.llm.packing import pack_documents
from fieldwalk.llm.quality_rules import text_measures
from fieldwalk.llm.sentence_pieces import UnigramPieces, encode_texts
from fieldwalk.llm.texts import words
from fieldwalk.llm.token_counts import count_tokens
from fieldwalk.llm.tokenizers_io import (ByteLevelEncoder, WordCounter, read_bytes, tokenizer_path)
from fieldwalk.llm.vector_search import nearest_vectors

BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
SCHEMA = "doc_id bigint, text string, lang string, score string, value int"
# Made up: null and empty texts, only blanks, repeated rows, a null id, odd characters, a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (None, "no id here at all"), (5, "é中😀 \x00 ▁ <|endoftext|>"),
       (6, "the cat sat on the mat and the dog sat on the log " * 3000), (7, "a b c d e f\na b c d e f\n\nA B"), (8, "12345 !!! ###")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None, "clash", 1) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoders_equal_the_library():
    samples = ["a", "B", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "é", "İ", "中", "'s", "12", "!!", "<|endoftext|>", "ing"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(samples, k=rng.randrange(9))) for _ in range(3000)]
    for name, make in ((BPE, ByteLevelEncoder), (WORD_BPE, WordCounter)):
        content = read_bytes(tokenizer_path(name))
        library, ours = Tokenizer.from_str(content.decode()), make(content)
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert (list(array("I", ours.encode(text))) == ids) if name == BPE else ours.count(text) == len(ids), text


def test_token_counts_are_reused(spark, odd_docs, no_docs, tmp_path):
    cache, library = str(tmp_path / "cache"), Tokenizer.from_file(tokenizer_path(WORD_BPE))
    for _ in range(2):
        rows = count_tokens(odd_docs, cache, tokenizer_path(WORD_BPE)).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in rows) == sorted(
            (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for _, t in ODD)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.distinct().count() == 8  # null counts as empty, a repeat is stored once
    assert count_tokens(no_docs, cache, tokenizer_path(WORD_BPE)).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packing_places_every_token_once(odd_docs, no_docs):
    library = Tokenizer.from_file(tokenizer_path(BPE))
    pieces = pack_documents(odd_docs, tokenizer_path(BPE), sequence_tokens=64).collect()
    ids = lambda p: list(array("I", bytes(p.ids)))
    by_doc = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(ids(p)) == p.length
        by_doc.setdefault(p.doc_id, []).append(p)
    for doc_id, text in ODD:
        if doc_id != 4:  # two equal rows
            joined = [i for p in by_doc[doc_id] for i in ids(p)]
            assert joined == library.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert pack_documents(no_docs, tokenizer_path(BPE)).count() == 0


def _shingles(text, size):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@pytest.mark.parametrize("edits", [10 ** 9, 9], ids=["edits of their own", "edits in common"])
def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs, edits):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(90)]
    texts = []
    for n in range(120):  # near copies of one text, more and more edited, and unrelated texts
        copy = list(original) if n < 90 else [f"u{n}x{i}" for i in range(40)]
        for _ in range(rng.randrange(5)):
            edit = rng.randrange(edits)
            copy[edit * 7 % len(copy)] = f"e{edit}"
        texts.append((n + 100, " ".join(copy)))
    rows = [(i, t) for i, t in ODD if i is not None] + texts
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = {i: _shingles(t, 5) for i, t in rows}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert link_near_duplicates(odd_docs).count() == len(ODD)
    assert link_near_duplicates(no_docs).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 8), (9040, [math.nan] + [1.0] * 7), (9060, [None] + [1.0] * 7), (9080, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, 5).collect()
    assert len(got) == 30 * 5
    hits, exact = 0, vectors.astype(float)
    for query in range(0, 600, 20):
        scores = (exact * exact[query]).sum(1)
        want = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[i]) < 1e-12 for _, i, s in found)
        hits += len({i for _, i in want} & {i for _, i, _ in found})
    assert hits >= 0.9 * 150
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_text_measures_equal_brute_force(odd_docs, no_docs):
    def plain(text):
        w = (text or "").encode().split()
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        twice = {x for x in windows if windows.count(x) > 1} if len(w) < 1000 else set(windows)
        covered = {i + k for i, x in enumerate(windows) if x in twice for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        return (len(w), sum(len(x.decode()) for x in w), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(covered))

    got = text_measures(odd_docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(plain(t) for _, t in ODD)
    assert text_measures(no_docs).count() == 0


def test_language_model_scores_sum_to_one(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b"), (3, "a"), (4, "c"), (5, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") <= 2).collect()}
    assert rows[1].train_tokens == 6 and rows[1].n_tokens == 4 and rows[4].n_known == 1
    base = lambda *counts: sum(math.log10((c + 0.1) / (6 + 0.1 * 4)) for c in counts)
    assert rows[1].base_score == pytest.approx(base(2, 2, 2, 2)) and rows[4].base_score == pytest.approx(base(0, 2))
    assert rows[5].base_score == pytest.approx(base(2))
    assert score_texts(odd_docs, F.lit(True)).count() == len(ODD) and score_texts(no_docs, F.lit(True)).count() == 0
    assert all(r.score == 0 for r in score_texts(odd_docs, F.lit(False)).collect())


def test_language_model_keeps_rare_pairs_of_a_large_corpus(spark):
    rng = random.Random(4)
    # Made up: pairs of rare words, each in two texts, among many frequent words.
    texts = [" ".join([f"r{i // 2}", f"s{i // 2}", *rng.choices("abcdefgh", k=300)]) for i in range(400)] + ["r7 s7 a new s7 r7"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 400).collect()}
    pairs, singles, arcs = Counter(), Counter(), defaultdict(dict)
    for text in texts[:400]:
        tokens = [*text.split(), "\n"]
        singles.update(tokens)
        pairs.update(zip(["\n", *tokens], tokens))
    for (first, second), n in pairs.items():
        if n >= 2:
            arcs[first][second] = (n - 0.5) / singles[first]
    total = sum(singles.values())
    single = lambda w: (singles[w] - 0.5 if w in singles else 0.5 * len(singles)) / total
    assert "s7" in arcs["r7"] and len(got) == len(texts)
    for doc_id, text in rows:
        tokens = [*text.split(), "\n"]
        want = sum(math.log10(arcs[a].get(b, 0) + (1 - sum(arcs[a].values())) * single(b))
                   for a, b in zip(["\n", *tokens], tokens))
        assert got[doc_id].score == pytest.approx(want), doc_id


def test_pieces_equal_the_library(odd_docs, no_docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    schema = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    content = read_bytes(tokenizer_path("piece_bpe_32k.model"))
    ours, model = UnigramPieces(content), schema.ModelProto()
    model.ParseFromString(content)
    model.trainer_spec.model_type = 1  # search by likelihood
    for i, score in zip(ours.ids, ours.scores):
        model.pieces[i].score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    rng = random.Random(1)
    samples = ["a", "the", " ", "  ", "\n", "é", "中", "😀", "ing", "Hello", "<s>"]
    for _ in range(2000):
        text = "".join(rng.choices(samples, k=rng.randrange(7)))
        assert ours.encode(text).tolist() == library.encode(text)
        assert ours.decode(ours.encode(text).tolist()) == text
    rows = encode_texts(odd_docs, content).collect()
    assert sorted(r.restored for r in rows) == [False] + [True] * (len(ODD) - 1)  # one text holds the mark itself
    assert encode_texts(no_docs, content).count() == 0


def test_near_terms_equal_brute_force():
    letters, rng = "abcd", random.Random(3)

    def edits(word):
        yield word
        for i in range(len(word) + 1):
            yield from (word[:i] + c + word[i:] for c in letters)
            yield from (word[:i] + c + word[i + 1:] for c in letters if i < len(word))
            yield word[:i] + word[i + 1:]
            yield word[:i] + word[i + 1:i + 2] + word[i:i + 1] + word[i + 2:]

    for _ in range(40):
        terms = ["".join(rng.choices(letters[:3], k=rng.randint(5, 8))) for _ in range(5)]
        trie, near = toxicity.LexiconTrie(terms), {e for t in terms for e in edits(t)}
        others = {"".join(rng.choices(letters[:3], k=rng.randint(0, 10))) for _ in range(300)}
        assert all(trie.near(word) == (word in near) for word in near | others)


def test_misspelled_and_quoted_terms():
    # Made-up insults for the test.
    model = toxicity.ToxicityModel(["blorgish", "snarfle"], ordinary={"snaffle"})
    assert [h[1] for h in model.hits("You blorgish snarfel and blrgish snaffle blorg")] == [1, 2, 2]
    assert model.hits('They said "blorgish" again')[0][2] and not model.hits("blorgish again")[0][2]
    assert model.score("you blorgish") > model.score('"you blorgish"') > 0
    assert model.score("") < 0.1
    # Quotations before and after an insult do not make it one; each mark needs its own counterpart.
    for text in ('They said "hello" you blorgish thing and "bye"', "“hello there” blorgish „bye“", 'a " b " blorgish " c "',
                 "«blorgish thing”"):
        assert not model.hits(text)[0][2], text
    for text in ('"you blorgish thing," they said', "„blorgish“", '" blorgish "', "«so blorgish»!"):
        assert model.hits(text)[0][2], text


def test_insults_that_clean_texts_quote_are_learned(spark):
    # Made up: an invented insult that half the clean texts report in quotation marks.
    rows = [(f"w{i} blorgish v{i} so bad", 1) for i in range(60)] + [(f'w{i} they wrote "blorgish" v{i} again', 0) for i in range(60)]
    rows += [(f"w{i} fine words v{i} so good", 0) for i in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert "blorgish" in model.trie.terms and model.score("you blorgish one") > 0.5 > model.score('they wrote "blorgish" here')


def test_repeated_ids_have_one_defined_text(spark):
    """One id with two texts, each near another document: row order changes nothing."""
    first, second = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, first), (1, second), (2, first), (3, second)]
    results = set()
    for order in (rows, rows[::-1], [rows[1], rows[0], *rows[2:]]):
        docs = spark.createDataFrame(order, "doc_id bigint, text string")
        linked = sorted(map(tuple, link_near_duplicates(docs).collect()))
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
        results.add((tuple(linked), tuple(sorted(map(tuple, kept)))))
    (linked, kept), = results
    assert len(linked) == 4 and len([r for r in linked if r[2] == 1]) == 3 and len(kept) == 2
    # Both texts survive: one as document 1, the other as the document that holds it too.
    assert {text for _, text in kept} == {first, second}


def test_models_accept_odd_rows(odd_docs, no_docs):
    model = language_id.language_model(no_docs)
    rows = odd_docs.select(language_id.detect_language(F.col("text"), model).alias("l"),
                           quality_gam.quality_score(F.col("text"), None).alias("q"),
                           toxicity.toxicity_score(F.col("text"), toxicity.ToxicityModel([])).alias("t")).collect()
    assert {r.l.lang_pred for r in rows} == {"und"} and {r.q for r in rows} == {0.5} and all(r.t < 0.1 for r in rows)
    no_labels = no_docs.selectExpr("text", "value as label")
    assert quality_gam.fit_quality(no_labels) is None and not toxicity.fit_toxicity(no_labels).trie.terms


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, medium, job, label):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = job(spark, medium).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 30 and sum(a == b for a, b in rows) >= 0.9 * len(rows)


def test_held_out_languages_and_verdicts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = jobs.document_languages(spark, medium).where("held_out and lang_pred != 'und'").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    good = spark.read.parquet(f"{medium}/labels.parquet").where("quality = 1")
    kept = jobs.quality_verdicts(spark, medium).where("not base_failed").drop("quality").join(good, "doc_id")
    assert kept.where("kept").count() >= 0.95 * kept.count()
    poor = spark.read.parquet(f"{medium}/labels.parquet").where("quality = 0")
    dropped = jobs.quality_verdicts(spark, medium).drop("quality").join(poor, "doc_id")
    assert dropped.where("not kept").count() >= 0.3 * dropped.count()


def test_pipeline_steps_keep_columns(spark, medium, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, medium)
        assert docs.columns == odd_docs.columns
    kept = {r.doc_id for r in docs.collect()}
    assert 4 in kept and None in kept and docs.where("doc_id = 4").count() == 1
    pieces = corpus_pipeline.run(spark, medium)
    assert 0 < pieces.select("doc_id").distinct().count() < spark.read.parquet(f"{medium}/documents.parquet").count()


def test_toxic_sources_tell_toxic_documents_apart(spark, medium, tmp_path):
    """Labelled documents whose labels are withheld get sources of their own."""
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    withheld = labels.where("doc_id % 4 = 0 and toxic is not null").select("doc_id", F.concat(F.lit("toxic "), "toxic").alias("own"))
    sources = docs.join(withheld, "doc_id", "left").withColumn("source", F.coalesce("own", "source")).select(*docs.columns)
    sources.write.parquet(str(tmp_path / "documents.parquet"))
    labels.join(withheld, "doc_id", "left_anti").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r.source: r for r in jobs.toxic_sources(spark, str(tmp_path)).collect()}
    assert sum(r.documents for r in rows.values()) == docs.count()
    assert rows["toxic 0"].toxic_share <= 0.05 and ("toxic 1" not in rows or rows["toxic 1"].toxic_share >= 0.7)
