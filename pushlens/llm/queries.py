"""Each operator over the tables of one folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.llm.classifier import quality_scores
from pushlens.llm.curriculum import mix_sources
from pushlens.llm.exact_copies import exact_copies
from pushlens.llm.line_templates import without_recurring_lines
from pushlens.llm.manifest import digest, folded, manifest, proof_digest
from pushlens.llm.near_duplicates import near_duplicates
from pushlens.llm.outliers import STATISTICS, quality_verdicts
from pushlens.llm.packing import pack_documents
from pushlens.llm.shared_passages import without_shared_passages
from pushlens.llm.site_templates import main_texts
from pushlens.llm.storage import fresh_folder
from pushlens.llm.token_counts import count_tokens
from pushlens.llm.wavelet import read_documents, write_token_shards
from pushlens.llm.whitening import whitened

#: Tokens that fit a model's context.
CONTEXT = 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def robust_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_verdicts(documents(spark, tables_dir)).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it overflows the context."""
    counted = count_tokens(documents(spark, tables_dir), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(documents(spark, tables_dir), ["doc_id"], CONTEXT)


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as wavelet matrices, read the files back and locate each document there."""
    folder = fresh_folder(spark, "token-file")
    write_token_shards(documents(spark, tables_dir), ["doc_id"], folder)
    return read_documents(spark, folder)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies(documents(spark, tables_dir), "doc_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80%, each kept once."""
    grouped = near_duplicates(documents(spark, tables_dir), "doc_id", size=4)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes, in the order of training."""
    mixed = mix_sources(documents(spark, tables_dir), ["doc_id"])
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "position").orderBy("position", "doc_id")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return without_recurring_lines(documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    return without_shared_passages(documents(spark, tables_dir)).drop("kept")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs for all documents under one root, and which of a later copy's rows still lead to it.

    In the later copy every seventh id's character count is one too high, as a careless rewrite might leave it.
    """
    stated = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    later = digest(*[c + 1 if i == 3 else c for i, c in enumerate(stated)])
    leaf = digest(*stated)
    proven = manifest(documents(spark, tables_dir), "lang", ["doc_id"], leaf,
                      {"doc_id": F.col("doc_id"), "later": F.when(changed, later).otherwise(leaf)})
    folded_root = folded(F.col("later"), F.col("proof")).alias("folded_root")
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded_root).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = quality_scores(documents(spark, tables_dir), "doc_id", labels, "quality")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four main axes, each scaled to unit variance."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", components=4)
