"""Queries that run each operator on a source directory, summarizing texts and spans as counts and digests.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``benchmark`` (item_id, text). Model-based operators exclude a fixed fold of the documents,
marked ``held_out``, from training so it can be used for evaluation. Rows with a null ID are never held out.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.decontamination import find_contamination
from stocktide.llm.language import LanguageModel
from stocktide.llm.packing import pack_documents
from stocktide.llm.pitman_yor import score_texts
from stocktide.llm.quality import QualityModel
from stocktide.llm.repetition import evaluate_repetition
from stocktide.llm.secret_scan import BASE_RULES, ScanCache
from stocktide.llm.simhash import find_near_duplicates
from stocktide.llm.substring_dedup import remove_repeated_passages
from stocktide.llm.suffix_dedup import remove_repeated_bytes
from stocktide.sinks import output_folder

MIN_QUALITY = 0.3
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID among its near-duplicates."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_table(spark, source_dir, "documents")).withColumn(
        "fingerprint", fingerprint_hex
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score every document."""
    scored = score_texts(read_table(spark, source_dir, "documents"), ~_in_fold(1, of=5))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def secret_findings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. Reusing the same ``output_dir`` makes the scan incremental."""
    scanned = open_scan_cache(spark, output_dir).scan(
        read_table(spark, source_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def repetition_filter_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that are too short or too repetitive."""
    evaluated = evaluate_repetition(read_table(spark, source_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    summary_cols = _count(F.col("item_ids")).alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *summary_cols, "contaminated", "n_near"
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing_layout(read_table(spark, source_dir, "documents"), tokenizer_dir)


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen passages of at least 20 words."""
    cleaned = remove_repeated_passages(
        read_table(spark, source_dir, "documents"), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_byte_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 200 bytes."""
    cleaned = remove_repeated_bytes(read_table(spark, source_dir, "documents"))
    summary_cols = _count(F.col("spans")).alias("n_spans"), F.sha2("kept", 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    docs = read_table(spark, source_dir, "documents")
    score = fit_quality_model(docs, read_table(spark, source_dir, "labels")).score()
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model, excluding labels in the held-out fold."""
    return QualityModel.fit(docs, labels.filter(~_in_fold(0, of=5)))


def open_scan_cache(spark: SparkSession, output_dir: str | None = None) -> ScanCache:
    """Open the secret scan cache in ``output_dir``, defaulting to a new cache in the shared directory."""
    return ScanCache(spark, output_folder(spark, output_dir, "secret_ledger"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each packed piece's location and token ID checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
