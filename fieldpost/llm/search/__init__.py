"""Maximum inner product search: exact with KD-trees, or faster but approximate with vantage-point trees."""

from fieldpost.llm.search.kd_tree import exact_top_k
from fieldpost.llm.search.tiles import brute_force_top_k, recall
from fieldpost.llm.search.vp_tree import approximate_top_k

__all__ = ["approximate_top_k", "brute_force_top_k", "exact_top_k", "recall"]
