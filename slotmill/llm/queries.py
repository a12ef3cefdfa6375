"""Ready-made jobs: each applies one operator with production parameters to a whole table below ``tables_dir``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.llm import (
    byte_bpe, codebooks, decontaminate, language, main_text, periodic_runs, personal_data, quality, repeats, simhash, toxicity, warc,
)
from slotmill.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    ledger = quality.quality_ledger(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    measures = [F.col(f"ledger.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return ledger.select("doc_id", *measures, (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"),
                         F.col("ledger.failed").alias("failed_rules"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["start"]))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded bytes of every document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), vocabulary)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind of the plain spans, and the places of all."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("document.doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one; the rest is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("document.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from archives written from all pages."""
    pages = _table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc.archive_and_read(spark, pages, scratch_path(spark, "pages"))
    return records.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 35 words that occur more than once in the corpus."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"), repeats.WORDS)
    return found.select("document.doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once in the corpus."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"), repeats.BYTES)
    return found.select("document.doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity for every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.ToxicityChain(("low_quality", "toxic")).fit(toxicity.draw_labelled(docs, labels))
    return chain.score(docs).select("document.doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(_table(spark, tables_dir, "pages"), keep=("page_id", "url"))
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document in digest form, and the one that repeats most often."""
    found = periodic_runs.collapse_runs(docs)
    none = F.lit(None).cast(periodic_runs.RUN)
    strongest = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("document.doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("run"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "run.start", "run.length", "run.period",
                        F.expr("1000 * run.length div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as 16 codes, with its own error and that of its label."""
    rows = _table(spark, tables_dir, "embeddings")
    books, codes = codebooks.compress_vectors(rows, "vec_id", "embedding", keep=("vec_id", "label"))
    by_label = codes.groupBy(F.col("row.label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("row.label").eqNullSafe(F.col("same"))).select(
        "row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
