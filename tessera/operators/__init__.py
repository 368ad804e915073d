"""Reusable relational operators built from DataFrame calls."""

from tessera.operators.aggregates import (count_by, count_distinct_by, distinct_count,
                                          global_stats, mean_count, mean_count_by,
                                          mean_count_by_tag, nest_ranked, pivot_mean,
                                          stack_metrics, sum_mean_by, weighted_mean_count)
from tessera.operators.indexing import dense_index
from tessera.operators.dimensions import (chained_lookup, greatest_per_key,
                                          lookup_join)
from tessera.operators.ranking import best_row, mark_best, top_k, top_k_per_group
from tessera.operators.rows import drop_short_lines, split_invalid_numeric, union_all

__all__ = [
    "count_distinct_by", "distinct_count", "global_stats", "mean_count_by", "mean_count_by_tag",
    "sum_mean_by", "chained_lookup",
    "count_by", "mean_count", "nest_ranked", "pivot_mean", "stack_metrics",
    "weighted_mean_count", "greatest_per_key", "lookup_join", "best_row",
    "mark_best", "top_k", "top_k_per_group", "drop_short_lines", "split_invalid_numeric",
    "union_all", "dense_index",
]
