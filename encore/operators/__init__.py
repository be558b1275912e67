"""Generic DataFrame operators that stay parallel at any scale: gap-free keys, latest row
per key, ordered per-key work split into time buckets, and PageRank."""

from encore.operators.graph import page_rank
from encore.operators.keys import dense_keys
from encore.operators.latest import latest_one, latest_ties
from encore.operators.sequences import gap_runs, previous_in_order

__all__ = [
    "dense_keys",
    "gap_runs",
    "latest_one",
    "latest_ties",
    "page_rank",
    "previous_in_order",
]
