"""The document jobs: each reads its tables below a data folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.fingerprints import compare_with_next
from farebox.llm.language_model import score_texts
from farebox.llm.lexical_search import search
from farebox.llm.mixing import mix_sources
from farebox.llm.near_duplicates import Likeness, near_duplicate_groups
from farebox.llm.neighbours import nearest_neighbours
from farebox.llm.packing import pack_documents
from farebox.llm.periodic_runs import find_periodic_runs
from farebox.llm.personal_data import BASE_KINDS, find_personal_data
from farebox.llm.repeated_text import remove_repeated_text
from farebox.llm.similarity_join import Overlap, join_alike
from farebox.llm.storage import shared_folder
from farebox.llm.token_counts import count_tokens
from farebox.llm.toxicity import fit_toxicity, score_toxicity

# Longest document, in tokens, that fits one training window.
WINDOW_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer below the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: three-word shingles, linked from 85 percent of their joint set."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), Likeness(words=3, percent=85))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and their likeness."""
    return compare_with_next(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens went in packed sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), WINDOW_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeated_text(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by a checksum of their ids, never teaches the model."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four base kinds, their digest, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text; a tenth of the texts, by a checksum of their ids, never teaches the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("teaches"))
    return score_texts(documents, "teaches").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix with source weights 1, 2, 3, 1, ... takes."""
    return mix_sources(table(spark, data_dir, "documents"), weights=(1, 2, 3))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it overflows a training window; starts from an empty cache."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                          shared_folder(spark, "token-counts"), by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Runs of repeated words per document: their number, the longest one (nulls without any), and digests of all runs
    and of the text that writes each run once."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("turn"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return find_periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length", (-F.col("longest.turn")).alias("period"),
        F.expr("1000 * longest.length div -longest.turn").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), most=50)


def alike_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 percent of their joint four-word shingles, directly or through others."""
    return join_alike(table(spark, data_dir, "documents"), Overlap(words=4, percent=85))
