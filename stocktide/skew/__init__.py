"""Joins, rankings, timelines and graph algorithms that stay parallel under data skew.

A best-selling product or a large customer can account for a third of a table. Sums handle such hot keys
through partial aggregation. Joins and windows don't, so the operators use these skew-aware variants.
"""

from stocktide.skew.components import connected_components
from stocktide.skew.joins import condense_hot_keys, latest, lookup, salted_lookup
from stocktide.skew.pairs import frequent_pairs
from stocktide.skew.timelines import runs, with_state_at

__all__ = [
    "condense_hot_keys",
    "connected_components",
    "frequent_pairs",
    "latest",
    "lookup",
    "runs",
    "salted_lookup",
    "with_state_at",
]
