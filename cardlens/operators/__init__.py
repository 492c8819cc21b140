"""Reusable DataFrame operators."""

from cardlens.operators.dedupe import one_row_per_key
from cardlens.operators.positions import global_positions, ntile_from_position, ranked_within_groups, ntile
from cardlens.operators.topk import top_k, top_k_per_group

__all__ = ["one_row_per_key", "global_positions", "ntile_from_position", "ranked_within_groups",
           "ntile", "top_k", "top_k_per_group"]
