"""Near-duplicate detection with SimHash, using the pigeonring principle to prune candidate pairs.

If two fingerprints within Hamming distance k are split into a ring of m segments, there is a starting segment
from which every chain of l consecutive segments differs in at most l * k / m bits (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018).

These thresholds allow only a few combinations of differing segments in a chain. For each combination, the
remaining segments form a bucket key: by default, 24 keys of 32 bits. Within a bucket, a pair must pass the
chain's thresholds before its full distance is computed, and each task emits only a spanning forest of the
matches. Fingerprints are deduplicated first, and an oversized bucket is split using a new ring over the bits
outside its key.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stocktide.llm.arrays import run_start_mask
from stocktide.llm.batches import Columns, map_groups, map_texts
from stocktide.llm.tables import (
    IDENTITY,
    identity_columns,
    broadcast_or_salted_join,
    materialize,
    nest_rows,
)
from stocktide.llm.texts import text_bytes
from stocktide.skew import connected_components, latest

BITS = 64
HASH_SEED = 42


class BandFilter(NamedTuple):
    """A candidate filter: a pair must match on the ``key`` bits and be within the threshold for each of ``prefixes``."""

    key: int
    prefixes: tuple[int, ...]


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria and search tuning parameters. Only the first two fields affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 8
    chain_length: int = 5
    max_bucket: int = 4096

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.segments
            and 1 <= self.chain_length <= self.segments
        ):
            raise ValueError(
                "the ring needs more segments than max_distance, and at least chain_length"
            )

    @property
    def budgets(self) -> list[int]:
        """The maximum cumulative Hamming distance allowed after each segment of a chain."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.chain_length + 1)
        ]

    def chains(self, equal_bits: int = 0) -> Iterator[BandFilter]:
        """Yield chain filters such that every near-duplicate pair matching on ``equal_bits`` passes at least one."""
        free_bits = [bit for bit in range(BITS) if not equal_bits >> bit & 1]
        ring = [
            sum(1 << bit for bit in segment_bits.tolist())
            for segment_bits in np.array_split(free_bits, self.segments)
        ]
        thresholds = self.budgets
        for start in range(self.segments):
            chain = (ring[start:] + ring[:start])[: self.chain_length]
            for mismatch_positions in combinations(
                range(self.chain_length), thresholds[-1]
            ):
                if all(
                    prior_mismatches < thresholds[pos]
                    for prior_mismatches, pos in enumerate(mismatch_positions)
                ):
                    key_mask = sum(
                        segment
                        for pos, segment in enumerate(chain)
                        if pos not in mismatch_positions
                    )
                    yield BandFilter(equal_bits | key_mask, tuple(accumulate(chain)))


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words, including nulls, have fingerprint 0 and are matched like any other. A row with a null
    id can still connect other rows; ``component_id`` is null only if every id in the component is null. Rows
    that share an id are linked only if their texts are near-duplicates.
    """
    with ExitStack() as scope:
        grouped_df = materialize(_with_duplicate_group(docs, settings, scope))
    group_stats_df = grouped_df.groupBy("group").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("rows")
    )
    labeled_df = broadcast_or_salted_join(
        grouped_df,
        materialize(group_stats_df.filter(F.col("rows") > 1)),
        ["group"],
        "left",
    )
    return labeled_df.select(
        "doc_id", "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per duplicate group: the one with the smallest id, nulls last. Row hashes break ties."""
    min_identity = F.min(F.struct(F.isnull("doc_id"), *IDENTITY)).alias("first")
    with ExitStack() as scope:
        first_per_group_df = (
            _with_duplicate_group(docs, settings, scope)
            .groupBy("group")
            .agg(min_identity)
        )
        canonical_df = materialize(
            first_per_group_df.select("first.doc_id", "first.text_hash")
        )
    # The key is never null, so the row deduplication and the join can share one shuffle.
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    keyed_df = nest_rows(
        docs, F.concat_ws(":", *identity_columns()).alias("key")
    ).withColumn("others", tiebreaker)
    canonical_keys_df = canonical_df.select(F.concat_ws(":", *IDENTITY).alias("key"))
    # Use an inner join: Spark would push a semi join below the deduplication and shuffle the texts twice.
    return (
        latest(keyed_df, ["key"], ["others"])
        .join(canonical_keys_df, "key")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 shingle hashes, after ASCII lowercasing."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each ``fingerprint`` to ``component``, the minimum of its connected component. Self-mappings are omitted."""
    spark = fingerprints.sparkSession
    with ExitStack() as scope:
        pending_df = materialize(
            fingerprints.select(
                "fingerprint", F.lit(0).cast("long").alias("equal_bits")
            ).distinct(),
            scope,
        )
        forest_dfs, pending_masks = [], [0]
        while pending_masks:
            # At every depth, the number of chains is bounded by the settings, regardless of data size.
            parent_masks, chains = zip(
                *(
                    (mask, chain)
                    for mask in pending_masks
                    for chain in settings.chains(mask)
                )
            )
            band_keys = {
                "equal_bits": _to_int64(parent_masks),
                "key": _to_int64([chain.key for chain in chains]),
            }
            band_keys = F.broadcast(
                spark.createDataFrame(
                    pa.table({**band_keys, "chain": np.arange(len(chains))})
                )
            )
            bucket_id = F.xxhash64(
                "chain", F.col("fingerprint").bitwiseAND(F.col("key"))
            )
            bucketed_df = pending_df.join(band_keys, "equal_bits").withColumn(
                "group", bucket_id
            )

            bucket_sizes_df = (
                bucketed_df.filter(F.bit_count("key") <= BITS - settings.segments)
                .groupBy("group", "chain")
                .count()
            )
            oversized_df = materialize(
                bucket_sizes_df.filter(F.col("count") > settings.max_bucket).drop(
                    "count"
                ),
                scope,
            )
            candidates_df = broadcast_or_salted_join(
                bucketed_df, oversized_df, oversized_df.columns, "left_anti"
            ).select("group", "chain", "fingerprint")
            build_forest = partial(
                _spanning_forest,
                settings,
                np.array([chain.prefixes for chain in chains], np.uint64),
            )
            forest_dfs.append(
                map_groups(candidates_df, build_forest, "fingerprint long, root long")
            )

            pending_masks = sorted(
                {
                    chains[row.chain].key
                    for row in oversized_df.select("chain").distinct().collect()
                }
            )
            if pending_masks:
                to_split_df = broadcast_or_salted_join(
                    bucketed_df, oversized_df, oversized_df.columns, "left_semi"
                )
                pending_df = materialize(
                    to_split_df.select(
                        "fingerprint", F.col("key").alias("equal_bits")
                    ).distinct(),
                    scope,
                )
        return connected_components(
            materialize(reduce(DataFrame.union, forest_dfs).distinct(), scope),
            "fingerprint",
            "root",
        )


def _with_duplicate_group(
    docs: DataFrame, settings: SimHashSettings, scope: ExitStack
) -> DataFrame:
    def compute_fingerprints(chunk: pa.RecordBatch) -> Columns:
        fingerprints = [
            fingerprint(text, settings.shingle_words)
            for text in chunk["text"].to_pylist()
        ]
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "fingerprint": fingerprints,
        }

    texts_df = docs.select(*identity_columns(), text_bytes())
    fingerprints_df = materialize(
        map_texts(
            texts_df,
            compute_fingerprints,
            "doc_id long, text_hash long, fingerprint long",
        ),
        scope,
    )
    clustered_df = broadcast_or_salted_join(
        fingerprints_df,
        cluster_fingerprints(fingerprints_df, settings),
        ["fingerprint"],
        "left",
    )
    return clustered_df.select(
        *fingerprints_df.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def _to_int64(masks: list[int] | tuple[int, ...]) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)


def _spanning_forest(
    settings: SimHashSettings, prefixes: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    """Link near-duplicates in each bucket with union-find. Each pass compares rows ``gap`` apart in all buckets."""
    fingerprints = batch["fingerprint"].to_numpy()
    chain_ids = batch["chain"].to_numpy()
    bucket_ids = np.append(np.cumsum(run_start_mask(batch["group"].to_numpy())), 0)
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    gap = 1
    while len(active := active[bucket_ids[active] == bucket_ids[active + gap]]):
        left = active[roots[active] != roots[active + gap]]
        diff_bits = (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
        for prefix_idx, threshold in enumerate(settings.budgets):
            within_threshold = (
                np.bitwise_count(diff_bits & prefixes[chain_ids[left], prefix_idx])
                <= threshold
            )
            left = left[within_threshold]
            diff_bits = diff_bits[within_threshold]
        left = left[np.bitwise_count(diff_bits) <= settings.max_distance]
        roots = _union_roots(roots, left, left + gap)
        gap += 1
    is_linked = np.bincount(roots)[roots] > 1
    return {
        "fingerprint": fingerprints[is_linked],
        "root": fingerprints[roots[is_linked]],
    }


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
