"""The corpus operators over a folder of tables, ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontaminate, language, mixing, ngrams, part_codes, pseudonyms, quality, secrets, sharding, token_alignment, top_matches, warc
from clickguard.llm import near_copies as copies
from clickguard.session import materialize

SHARDS = 40
PSEUDONYM_KEY = "corpus-2026"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in one of the folds, which are dealt by its id; a null id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-copies by word pairs, and whether it is the one to keep."""
    return copies.near_copies(table(spark, data_dir, "documents"), shingle=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    found = sharding.shards_of(materialize(rows, "sizes"), ["doc_id", "text_crc32", "size"], SHARDS)
    return found.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return pseudonyms.pseudonymised(table(spark, data_dir, "documents"), PSEUDONYM_KEY)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for each document."""
    return quality.judged(table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each document is due in a stream that mixes the sources by their target weights."""
    return mixing.mixed(table(spark, data_dir, "documents").select("doc_id", "source"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document, and the spans to remove."""
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    records = warc.read_archives(warc.write_archives(table(spark, data_dir, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to", "archive", "offset", "gap")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    return secrets.secrets(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labels; the rest is held out."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(3, 1)
    model = language.fit(docs.where(~held_out))
    return language.languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of each document by a model of six sevenths of them; the rest is held out."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(7, 2)
    model = ngrams.train(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), F.lit(model.total).cast("long").alias("train_tokens"), "text")
    return ngrams.scored(rows, model)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of sixteen entries for each vector, with its error and that of all vectors of its label."""
    codes, books = part_codes.part_codes(table(spark, data_dir, "embeddings"), keep=("label",))
    totals = codes.groupBy("kept.label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return codes.join(totals, F.col("kept.label").eqNullSafe(totals["label"])).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth id."""
    rows = table(spark, data_dir, "embeddings")
    return top_matches.top_matches(rows, rows.where(F.col("vec_id") % 100 == 0))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a BPE of pieces align in each document. Their
    files are in the folder ``tokenizers``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    return token_alignment.token_alignment(table(spark, data_dir, "documents"), *files)
