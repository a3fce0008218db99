"""The operators applied to a folder of tables: documents, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.llm import language_id, quality_gam, toxicity
from fieldwalk.llm.hard_negatives import hard_negatives
from fieldwalk.llm.lm_scoring import score_texts
from fieldwalk.llm.merkle_manifest import dataset_manifest, folded, leaf_digest, siblings
from fieldwalk.llm.near_duplicates import link_near_duplicates
from fieldwalk.llm.packing import SEQUENCE_TOKENS, pack_documents
from fieldwalk.llm.quality_rules import judge_quality
from fieldwalk.llm.sentence_pieces import encode_texts
from fieldwalk.llm.texts import fold, label_sample, table
from fieldwalk.llm.token_counts import count_tokens
from fieldwalk.llm.tokenizers_io import read_bytes, tokenizer_path
from fieldwalk.llm.vector_search import nearest_vectors
from fieldwalk.llm.web_archives import PAGE, read_archives, write_archives
from fieldwalk.session import work_path


def _labelled(spark: SparkSession, base_dir: str, docs: DataFrame, label: str, folds: int, held_out: int,
              bound: int) -> DataFrame:
    sample = label_sample(table(spark, base_dir, "labels"), label, fold(F.col("doc_id"), folds) != held_out, bound)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    docs = table(spark, base_dir, "documents")
    model = quality_gam.fit_quality(_labelled(spark, base_dir, docs, "quality", 4, 2, quality_gam.TRAINING_BOUND))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                         quality_gam.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word shingles or more."""
    return link_near_duplicates(table(spark, base_dir, "documents"), shingle_words=4)


def toxicity_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labels of ``docs``, a fifth of them held out."""
    return toxicity.fit_toxicity(_labelled(spark, base_dir, docs, "toxic", 5, 0, toxicity.TRAINING_BOUND))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, base_dir, "documents")
    model = toxicity_model(spark, base_dir, docs)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of documents in training sequences, with a checksum of their token ids."""
    pieces = pack_documents(table(spark, base_dir, "documents"),
                            tokenizer_path("byte_bpe_50k.json", tokenizer_folder), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.detect_language(F.col("text"), model).alias("l"))
            .select("doc_id", "held_out", "l.*"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is held out of training."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def document_token_counts(spark: SparkSession, base_dir: str, cache_path: str | None = None,
                          tokenizer_folder: str | None = None) -> DataFrame:
    """Tokens of every document; name a ``cache_path`` to reuse the counts of earlier runs."""
    counts = count_tokens(table(spark, base_dir, "documents"), cache_path or work_path(spark, "token-counts"),
                          tokenizer_path("word_bpe_49k.json", tokenizer_folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and the verdict of the weighted rules."""
    judged = judge_quality(table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    encoded = encode_texts(table(spark, base_dir, "documents"),
                           read_bytes(tokenizer_path("piece_bpe_32k.model", tokenizer_folder)))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "restored", "ids")


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, and what its proofs say when texts of a fifth of them lose their capitals."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.translate("text", letters, letters.lower())
    docs = table(spark, base_dir, "documents").withColumn("claimed", F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
        leaf_digest(*[changed if c == "text" else F.col(c) for c in MANIFEST_COLUMNS])))
    proofs = dataset_manifest(docs, MANIFEST_COLUMNS, "source", "doc_id", ["doc_id", "claimed"])
    checked = proofs.withColumn("folded_root", folded(F.col("proof"), F.coalesce("claimed", "leaf")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def archived_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """All pages written to web archives in ``folder`` and read back: how each one is stored."""
    folder = folder or work_path(spark, "web-archives")
    write_archives(table(spark, base_dir, "pages"), folder)

    def page(name: str) -> F.Column:
        return F.substring_index(name, PAGE, -1).try_cast("bigint")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, base_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def toxic_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, its documents and how many of them are toxic, to decide which sources to drop.

    All labels are learned from; a null or blank text is not toxic.
    """
    docs = table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(_labelled(spark, base_dir, docs, "toxic", 1, -1, toxicity.TRAINING_BOUND))
    toxic = (F.length(F.trim("text")) > 0) & (toxicity.toxicity_score(F.col("text"), model) >= 0.5)
    counts = (docs.select("source", F.coalesce(toxic, F.lit(False)).alias("toxic")).groupBy("source")
              .agg(F.count("*").alias("documents"), F.count_if("toxic").alias("toxic_documents")))
    return counts.withColumn("toxic_share", F.col("toxic_documents") / F.col("documents"))
