"""Detects benchmark contamination by searching a positional index of the documents for benchmark n-grams."""

from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.postings import PositionalIndex, extract_terms
from stocktide.llm.tables import (
    IDENTITY,
    identity_columns,
    broadcast_or_salted_join,
    materialize,
    nest_rows,
)


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document when benchmark n-grams of ``window`` words cover at least ``min_hit_percent`` of its words.

    Near matches, with terms displaced by up to ``slop`` positions, are reported but don't count as hits.
    """

    window: int = 13
    min_hit_percent: int = 5
    slop: int = 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Index ``docs`` and run ``measure_contamination`` against the ``item_id`` and ``text`` of ``benchmark``."""
    with ExitStack() as scope:
        return materialize(
            measure_contamination(PositionalIndex.build(docs, scope), benchmark, rule)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out contaminated rows. Rows with duplicate or null ids are each evaluated on their own text."""
    flagged = find_contamination(docs, benchmark, replace(rule, slop=0)).filter(
        "contaminated"
    )
    flagged = materialize(flagged.select(*IDENTITY).distinct())
    return broadcast_or_salted_join(
        nest_rows(docs, *identity_columns()), flagged, IDENTITY, "left_anti"
    ).select("row.*")


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute benchmark overlap metrics for each indexed row.

    Each item is split into n-grams of ``rule.window`` words, or used whole if it is shorter. Returns
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any exact n-gram match), the sorted
    ``item_ids`` of those n-grams, ``n_near`` (number of near matches) and ``contaminated``.

    Texts that are null or have no words never match, on either side. Duplicate item ids are listed once, and an
    item with a null id counts toward ``n_hit`` but isn't listed.
    """
    ngrams = materialize(_benchmark_ngrams(benchmark, rule.window))
    matches = index.search(ngrams.select("phrase_id", "terms").distinct(), rule.slop)
    exact_matches = matches.filter(F.col("displacement") == 0)

    spans = exact_matches.groupBy("entry", "start").agg(
        F.max(F.col("start") + F.col("length")).alias("end")
    )
    preceding_rows = (
        Window.partitionBy("entry")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hit_counts = (
        spans.withColumn("fresh", newly_covered)
        .groupBy("entry")
        .agg(F.sum("fresh").alias("n_hit"))
    )

    phrases = exact_matches.select("entry", "phrase_id").distinct()
    items = broadcast_or_salted_join(
        phrases, ngrams.select("phrase_id", "item_id"), ["phrase_id"], "inner"
    )
    items = items.groupBy("entry").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    near_counts = (
        matches.filter(F.col("displacement") > 0)
        .groupBy("entry")
        .agg(F.count("*").alias("n_near"))
    )

    joined = (
        index.documents()
        .join(hit_counts.join(items, "entry"), "entry", "left")
        .join(near_counts, "entry", "left")
    )
    n_words = F.col("n_words").cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        *IDENTITY,
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )


def _benchmark_ngrams(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's distinct n-grams. ``phrase_id`` is a 128-bit digest of ``terms``, so items can share one."""
    items = benchmark.select(
        "item_id", extract_terms(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    )
    ngrams = items.withColumn("first", starts).select(
        "item_id", F.slice("words", F.col("first"), size).alias("terms")
    )
    digest = F.unhex(F.substring(F.sha2(F.array_join("terms", " "), 256), 1, 32))
    return ngrams.distinct().withColumn("phrase_id", digest)
