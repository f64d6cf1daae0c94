"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is partitioned by document, like a search engine's shards. Building it requires no shuffle, and the
postings of even the most frequent term are distributed as evenly as the documents.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.tables import (
    IDENTITY,
    identity_columns,
    broadcast_or_salted_join,
    materialize,
)

# A term is a run of digits, lowercase ASCII letters and non-ASCII characters. Java matches this character class
# several times faster than a negated class of separators.
TERM_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Posting lists are joined on per-document position buckets of this size, so no term or document becomes a hot key.
_POSITION_BUCKET_SIZE = 16


def extract_terms(text: Column) -> Column:
    """Lowercase A-Z and tokenize the text into terms. Null text yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized ``postings`` with the ``term``, ``position`` and source row ID (``entry``) of every word.

    A document's first posting also stores its ``header``; a document with no words gets a null-term posting for it.
    Persist ``postings`` to any location to search the same corpus again later.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, scope: ExitStack | None = None
    ) -> "PositionalIndex":
        """Index every word of every row and materialize the postings in the shared directory."""
        entry = F.monotonically_increasing_id().alias("entry")
        tokenized = docs.select(
            entry, *identity_columns(), extract_terms(F.col("text")).alias("terms")
        )
        tokenized = tokenized.select(
            "entry",
            F.struct(*IDENTITY, F.size("terms").alias("n_words")).alias("header"),
            "terms",
        )
        postings = tokenized.select(
            "entry", "header", F.posexplode_outer("terms").alias("position", "term")
        )
        header = F.when(F.coalesce("position", F.lit(0)) == 0, F.col("header"))
        return cls(materialize(postings.withColumn("header", header), scope))

    def documents(self) -> DataFrame:
        """Return ``entry``, ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        return self.postings.filter(F.col("header").isNotNull()).select(
            "entry", "header.*"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each with a unique ``phrase_id`` and an array of ``terms``.

        Candidate start positions are the positions of a phrase's rarest term minus its offset. They are intersected
        with the posting list of the second-rarest term, and then with the remaining lists. From those lists, only
        postings near a surviving candidate are shuffled.

        Returns ``entry``, ``phrase_id``, ``start`` and ``displacement``. The displacement is 0 for an exact match;
        otherwise it is the largest distance, up to ``slop``, from a term's expected position to its nearest occurrence.
        """
        postings = self.postings.select(
            "term",
            "entry",
            "position",
            _position_bucket(F.col("position")).alias("stretch"),
        )
        with ExitStack() as scope:
            terms = materialize(self._by_rarity(phrases, scope), scope)
            rarest, second_rarest, remaining = (
                terms.filter(f"rarity {condition}")
                for condition in ("= 1", "= 2", "> 2")
            )
            rare_postings = materialize(
                broadcast_or_salted_join(
                    postings,
                    rarest.union(second_rarest).select("term"),
                    ["term"],
                    "left_semi",
                ),
                scope,
            )

            start = (F.col("position") - F.col("offset")).alias("start")
            seeds = broadcast_or_salted_join(rare_postings, rarest, ["term"], "inner")
            seeds = seeds.select(
                "entry", "phrase_id", start, F.lit(0).alias("displacement"), "length"
            )
            candidates = materialize(
                _intersect_postings(
                    seeds, second_rarest, rare_postings, slop, checked=1, due=F.lit(1)
                ),
                scope,
            )

            buckets = materialize(
                _explode_position_buckets(candidates, slop)
                .select("entry", "stretch")
                .distinct(),
                scope,
            )
            nearby_postings = broadcast_or_salted_join(
                postings, buckets, buckets.columns, "left_semi"
            )
            return materialize(
                _intersect_postings(
                    candidates,
                    remaining,
                    nearby_postings,
                    slop,
                    checked=2,
                    due=F.col("length") - 2,
                )
            )

    def _by_rarity(self, phrases: DataFrame, scope: ExitStack) -> DataFrame:
        """Return one row per phrase term, ranked by ``rarity``, where 1 is the term with the fewest postings."""
        length = F.size("terms").alias("length")
        terms = phrases.select(
            "phrase_id", length, F.posexplode("terms").alias("offset", "term")
        )
        query_terms = materialize(terms.select("term").distinct(), scope)
        counts = (
            broadcast_or_salted_join(
                self.postings.select("term"), query_terms, ["term"], "left_semi"
            )
            .groupBy("term")
            .count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        rank_cols = {
            "rarity": F.row_number().over(rarity_window),
            "fewest": F.first("count").over(rarity_window),
        }
        ranked = broadcast_or_salted_join(
            terms, materialize(counts, scope), ["term"], "left"
        ).withColumns(rank_cols)
        # A phrase cannot match if any of its terms is missing from the corpus.
        return ranked.filter(F.col("fewest").isNotNull()).drop("count", "fewest")


def _position_bucket(position: Column) -> Column:
    return F.floor(position / _POSITION_BUCKET_SIZE)


def _position_bounds(slop: int) -> tuple[Column, Column]:
    """Return the inclusive bounds on the positions of a candidate's terms."""
    return F.col("start") - slop, F.col("start") + F.col("length") - 1 + slop


def _explode_position_buckets(candidates: DataFrame, slop: int) -> DataFrame:
    return candidates.withColumn(
        "stretch", F.explode(F.sequence(*map(_position_bucket, _position_bounds(slop))))
    )


def _intersect_postings(
    candidates: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    slop: int,
    checked: int,
    due: Column,
) -> DataFrame:
    """Keep candidates that match the required number (``due``) of ``terms`` within ``slop``.

    Candidates with at most ``checked`` terms are already fully matched and pass through unchanged.
    """
    match_keys = ["entry", "phrase_id", "start", "length"]
    nearby_postings = _explode_position_buckets(candidates, slop).join(
        postings, ["entry", "stretch"]
    )
    nearby_postings = nearby_postings.filter(
        F.col("position").between(*_position_bounds(slop))
    )
    term_matches = broadcast_or_salted_join(
        nearby_postings,
        terms.select("phrase_id", "term", "offset"),
        ["phrase_id", "term"],
        "inner",
    )
    displacement = F.greatest(
        "displacement", F.abs(F.col("position") - F.col("offset") - F.col("start"))
    )
    hits = F.sort_array(
        F.collect_list(F.struct("offset", displacement.alias("shift")))
    ).alias("sightings")
    # Hits are sorted by offset and displacement, so the first hit for each offset is the nearest.
    nearest_hits = F.filter(
        "sightings",
        lambda hit, i: ~hit["offset"].eqNullSafe(F.get("sightings", i - 1)["offset"]),
    )
    matches = (
        term_matches.filter(displacement <= slop)
        .groupBy(*match_keys)
        .agg(hits)
        .filter(F.size(nearest_hits) == due)
    )
    matches = matches.select(
        *match_keys, F.array_max(nearest_hits["shift"]).alias("displacement")
    )
    return matches.unionByName(candidates.filter(F.col("length") <= checked))
