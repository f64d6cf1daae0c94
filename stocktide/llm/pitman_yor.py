"""Score texts with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens
that follow it. Each of its tables contributes one customer to a parent restaurant shared by all contexts. The
parent's base distribution is uniform over the training vocabulary plus one unknown word.

A Gibbs sweep has two distributed steps. Cells (bigram partitions) resample their table counts, given each context's
new-table rate and the parent weights. Shards (vocabulary partitions) aggregate table counts by word, resample the
parent, and sample new rates and weights. Only a few totals are collected to the driver, which samples the context
strength and the parent's new-table rate for the next sweep. A token's probability is its mean predictive
probability over the post-burn-in samples.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import compress, decompress_array
from stocktide.llm.batches import Columns, map_blocks
from stocktide.llm.bigrams import (
    ShardLayout,
    NumberedCorpus,
    Row,
    build_score_messages,
    read_array,
    cell_bigrams,
    cell_word_ids,
)
from stocktide.llm.parcels import MESSAGES_TYPE, Parcels, route_messages
from stocktide.llm.seating import (
    STRENGTH_GRID,
    sample_new_table_rates,
    sample_strength,
    sample_table_counts,
    strength_log_likelihood,
)
from stocktide.llm.tables import materialize

_TABLE_COUNTS_DTYPE = np.dtype(
    [("index", "<u4"), ("as_context", "<i8"), ("as_dish", "<i8")]
)
_SAMPLED_PARAMS_DTYPE = np.dtype([("pull", "<f4"), ("weight", "<f4")])
_CELL_STATE_SCHEMA = f"id long, busy_ids binary, busy_counts binary, seatings array<binary>, busy {MESSAGES_TYPE}"
_SHARD_STATE_SCHEMA = f"""id long, counts binary, singles binary, seatings array<binary>, drawn {MESSAGES_TYPE},
    customers long, tables long, weight double, evidence array<double>"""


@dataclass(frozen=True)
class SamplerConfig:
    """Model priors and chain length. ``strength`` is only the initial context strength, which is then resampled."""

    discount: float = 0.75
    strength: float = 100.0
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    block_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and min(self.strength, self.parent_strength, self.burn_in, self.samples) > 0
        ):
            raise ValueError(
                "the discount must lie between 0 and 1, and strengths and sweeps must be positive"
            )


def score_texts(
    docs: DataFrame, is_training: Column, config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    A text's tokens are its words, with A-Z lowercased, plus an end token; a null or empty text has only the end token.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    the log10 probability as ``score``, its ``perplexity``, and an add-half unigram baseline as ``base_score``.

    IDs do not affect the result, and duplicate rows count separately. With no training rows, every token has
    probability 1. Sampling is deterministic for a given corpus and seed, regardless of partitioning.
    """
    with ExitStack() as scope:
        corpus = NumberedCorpus.of(docs, is_training, config.block_bytes, scope)
        with ExitStack() as chain_scope:
            bigram_scores = materialize(
                _score_bigrams(corpus, config, chain_scope), scope
            )
        scores = materialize(corpus.document_scores(bigram_scores))
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": F.lit(corpus.tokens).cast("long"), "perplexity": perplexity}
    )


class _SweepTotals(NamedTuple):
    """Global sampler state after a sweep. ``unseated`` is the weight of the parent's unoccupied tables."""

    sweep: int
    strength: float
    parent_pull: float
    parent_customers: int = 0
    parent_tables: int = 0
    seated: float = 0.0
    unseated: float = 1.0


class _PosteriorSamples(NamedTuple):
    """Post-burn-in samples (``seatings``) for every cell and shard, with the corresponding sweep totals."""

    cells: DataFrame
    shards: DataFrame
    totals: list[_SweepTotals]


@dataclass(frozen=True)
class _Model:
    """Sampling and prediction steps that each run on a single cell or shard."""

    layout: ShardLayout
    sampling: SamplerConfig
    uniform: float

    def tally_singles(self, cell: Row) -> Columns:
        """Count tables for singleton bigrams. Each always has exactly one table, so it is never resampled."""
        *positions, counts = cell_bigrams(cell)
        return {
            "id": [cell["id"].as_py()],
            "all": self._tally(cell_word_ids(cell), positions, counts == 1),
        }

    def sum_singles(self, shard: Row) -> Columns:
        """Sum the table counts of singleton bigrams by word."""
        singleton_tables = _sum_table_counts(
            Parcels.read(shard["all"], _TABLE_COUNTS_DTYPE),
            len(read_array(shard, "counts")),
        )
        return {
            "id": [shard["id"].as_py()],
            "counts": [shard["counts"].as_py()],
            "singles": [compress(singleton_tables)],
        }

    def reseat_contexts(self, totals: _SweepTotals, cell: Row) -> Columns:
        """Resample table counts for repeated bigrams. The first sweep initializes them from the expected power law."""
        word_ids, positions = np.unique(
            read_array(cell, "busy_ids").reshape(2, -1), return_inverse=True
        )
        customers = read_array(cell, "busy_counts")
        discount = self.sampling.discount
        if totals.sweep:
            params = Parcels.read(cell["drawn"], _SAMPLED_PARAMS_DTYPE).records
            weights = params["weight"].astype(float) + totals.unseated * self.uniform
            parent_probs = weights / (totals.seated + totals.unseated)
            rates = params["pull"][positions[0]] * parent_probs[positions[1]]
            tables = sample_table_counts(
                customers, rates, discount, self._random(totals, cell, step=1)
            )
        else:
            tables = np.ceil(customers**discount).astype(np.int64)
        next_state = self._carried(totals, cell, tables, "busy_ids", "busy_counts")
        return {**next_state, "busy": self._tally(word_ids, positions, tables)}

    def reseat_parent(self, totals: _SweepTotals, shard: Row) -> Columns:
        """Resample each word's parent table count, parent weight, and new-table rate as a context."""
        counts = read_array(shard, "counts")
        messages = Parcels.read(shard["busy"], _TABLE_COUNTS_DTYPE)
        discount = self.sampling.discount
        rng = self._random(totals, shard, step=2)
        context_tables, customers = read_array(shard, "singles").reshape(
            2, -1
        ) + _sum_table_counts(messages, len(counts))
        tables = sample_table_counts(
            customers, totals.parent_pull * self.uniform, discount, rng
        )
        weights = rng.standard_gamma(customers - discount * tables)
        params = np.rec.fromarrays(
            [
                sample_new_table_rates(context_tables, totals.strength, discount, rng),
                weights,
            ],
            _SAMPLED_PARAMS_DTYPE,
        )
        # Store the counts as deltas, which are 0 for the many rare words.
        deltas = np.stack(
            [counts - context_tables, counts - customers, customers - tables]
        )
        return {
            **self._carried(totals, shard, deltas, "counts", "singles"),
            "drawn": messages.answered(params[messages.records["index"]]).column(),
            "customers": [customers.sum()],
            "tables": [tables.sum()],
            "weight": [weights.sum()],
            "evidence": [strength_log_likelihood(counts, context_tables, discount)],
        }

    def predict(self, sample_totals: Sequence[_SweepTotals], cell: Row) -> Columns:
        """Compute the log10 of each bigram's mean predictive probability over the samples."""
        (contexts, next_words, customers), discount = (
            cell_bigrams(cell),
            self.sampling.discount,
        )
        word_stats = Parcels.read(
            cell["seated"], _word_seating_dtype(len(sample_totals))
        ).records
        counts = word_stats["count"].copy()
        tables = np.minimum(customers, 1)
        prob_sum = np.zeros(len(customers))
        for sample_index, (totals, seating) in enumerate(
            zip(sample_totals, cell["seatings"].as_py())
        ):
            context_deltas, next_word_deltas, parent_deltas = word_stats["seatings"][
                :, sample_index
            ].T
            parent_customers = counts - next_word_deltas
            base_weight = (
                self.sampling.parent_strength + discount * totals.parent_tables
            ) * self.uniform
            parent_probs = (
                parent_customers
                - discount * (parent_customers - parent_deltas)
                + base_weight
            )
            parent_probs /= self.sampling.parent_strength + totals.parent_customers
            backoff_weights = totals.strength + discount * (counts - context_deltas)
            tables[customers > 1] = decompress_array(seating)
            weight = (
                customers
                - discount * tables
                + backoff_weights[contexts] * parent_probs[next_words]
            )
            prob_sum += weight / (totals.strength + counts[contexts])
        return {
            "id": [cell["id"].as_py()],
            "scores": build_score_messages(
                cell, np.log10(prob_sum / len(sample_totals))
            ),
        }

    def _carried(
        self,
        totals: _SweepTotals,
        row: Row,
        seating: np.ndarray,
        *passthrough_cols: str,
    ) -> Columns:
        """Build a row's state for the next sweep. After burn-in, append ``seating`` to its ``seatings``."""
        sample_index = totals.sweep - self.sampling.burn_in
        previous_seatings = row["seatings"].as_py() if sample_index > 0 else []
        seatings = [*previous_seatings, compress(seating)] if sample_index >= 0 else []
        return {
            "seatings": [seatings],
            **{name: [row[name].as_py()] for name in ("id", *passthrough_cols)},
        }

    def _tally(
        self, word_ids: np.ndarray, positions: Sequence[np.ndarray], tables: np.ndarray
    ) -> list:
        shard_ids, indexes = np.divmod(word_ids, self.layout.width)
        counts_by_role = [
            np.bincount(role_positions, tables, len(word_ids))
            for role_positions in positions
        ]
        return Parcels.to(
            shard_ids,
            np.rec.fromarrays([indexes, *counts_by_role], _TABLE_COUNTS_DTYPE),
        ).column()

    def _random(self, totals: _SweepTotals, row: Row, step: int) -> np.random.Generator:
        """Create an independent RNG for each step, sweep and row, so task retries are deterministic."""
        return np.random.default_rng(
            [self.sampling.seed, step, totals.sweep, row["id"].as_py()]
        )


def _score_bigrams(
    corpus: NumberedCorpus, config: SamplerConfig, scope: ExitStack
) -> DataFrame:
    """Count bigrams, run the sampler, and return each cell's score messages for its blocks."""
    model = _Model(corpus.layout, config, 1 / (corpus.types + 1))
    cells = materialize(corpus.cells(), scope)
    singletons = cells.select("id", "words", "contexts", "dishes", "counts")
    singletons = materialize(
        map_blocks(singletons, model.tally_singles, f"id long, all {MESSAGES_TYPE}"),
        scope,
    )
    shards = corpus.shards.join(route_messages(singletons, "all"), "id")
    shards = map_blocks(
        shards, model.sum_singles, "id long, counts binary, singles binary"
    )
    samples = _run_chain(
        model,
        cells.select("id", "busy_ids", "busy_counts"),
        materialize(shards, scope),
        scope,
    )

    requests = samples.shards.join(route_messages(singletons, "all"), "id")
    responses = route_messages(
        map_blocks(
            requests, _build_seating_messages, f"id long, seated {MESSAGES_TYPE}"
        ),
        "seated",
    )
    cells = (
        cells.drop("words", "busy_ids", "busy_counts")
        .join(samples.cells, "id")
        .join(responses, "id")
    )
    return map_blocks(
        cells,
        partial(model.predict, samples.totals),
        f"id long, scores {MESSAGES_TYPE}",
    )


def _run_chain(
    model: _Model, cells: DataFrame, shards: DataFrame, scope: ExitStack
) -> _PosteriorSamples:
    """Run the Gibbs sampler. Each sweep needs only the previous one's materialized state, so older state is deleted."""
    config = model.sampling
    rng = np.random.default_rng(model.sampling.seed)
    history = [
        _SweepTotals(
            0, config.strength, config.parent_strength + config.discount / model.uniform
        )
    ]
    previous_scope = ExitStack()
    for _ in range(config.burn_in + config.samples):
        sweep_scope = scope.enter_context(ExitStack())
        cells = materialize(
            map_blocks(
                cells, partial(model.reseat_contexts, history[-1]), _CELL_STATE_SCHEMA
            ),
            sweep_scope,
        )
        shards = shards.drop("drawn").join(route_messages(cells, "busy"), "id", "left")
        shards = materialize(
            map_blocks(
                shards, partial(model.reseat_parent, history[-1]), _SHARD_STATE_SCHEMA
            ),
            sweep_scope,
        )
        cells = cells.drop("busy").join(route_messages(shards, "drawn"), "id", "left")
        history.append(_sample_totals(len(history), shards, config, rng))
        previous_scope.close()
        previous_scope = sweep_scope
    sample_totals = history[-config.samples :]
    return _PosteriorSamples(
        cells.select("id", "seatings"),
        shards.select("id", "counts", "seatings"),
        sample_totals,
    )


def _sample_totals(
    sweep: int, shards: DataFrame, config: SamplerConfig, rng: np.random.Generator
) -> _SweepTotals:
    shard_stats = shards.select(
        F.posexplode(F.concat(F.array("customers", "tables", "weight"), "evidence"))
    )
    sums = dict(shard_stats.groupBy("pos").sum("col").collect())
    customers, tables, weight, *log_likelihoods = (
        sums.get(pos, 0.0) for pos in range(3 + len(STRENGTH_GRID))
    )
    return _SweepTotals(
        sweep=sweep,
        strength=sample_strength(np.array(log_likelihoods), rng),
        parent_pull=float(
            sample_new_table_rates(tables, config.parent_strength, config.discount, rng)
        ),
        parent_customers=round(customers),
        parent_tables=round(tables),
        seated=weight,
        unseated=rng.standard_gamma(config.parent_strength + config.discount * tables),
    )


def _sum_table_counts(messages: Parcels, num_words: int) -> np.ndarray:
    """Sum each word's table counts, separately as a context and as the next word (dish)."""
    records = messages.records
    return np.array(
        [
            np.bincount(records["index"], records[role], num_words)
            for role in _TABLE_COUNTS_DTYPE.names[1:]
        ],
        np.int64,
    )


def _word_seating_dtype(num_samples: int) -> np.dtype:
    return np.dtype([("count", "<i8"), ("seatings", "<i8", (num_samples, 3))])


def _build_seating_messages(shard: Row) -> Columns:
    """Build messages that send each cell the counts and per-sample seating statistics of its words."""
    seatings = np.stack(
        [
            decompress_array(seating).reshape(3, -1).T
            for seating in shard["seatings"].as_py()
        ],
        axis=1,
    )
    word_stats = np.rec.fromarrays(
        [read_array(shard, "counts"), seatings], _word_seating_dtype(seatings.shape[1])
    )
    requests = Parcels.read(shard["all"], _TABLE_COUNTS_DTYPE)
    return {
        "id": [shard["id"].as_py()],
        "seated": requests.answered(
            word_stats.take(requests.records["index"])
        ).column(),
    }
