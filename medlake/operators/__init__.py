"""Reusable DataFrame operators.

- `history`: type-2 history (`scd2`), change-detecting versions and their
  incremental merges.
- `unpivot`: numbered repeating columns to one row per filled slot.
- `dedupe`: latest or earliest delivered version per key, exact de-duplication.
- `intervals`: bucketed range semi-join, episode chaining.
- `sequences`: `lead`, running maxima and as-of lookups that split a hot entity over tasks.
- `quantiles`: exact nearest-rank percentiles without gathering a group.
- `ranking`: top-k reports.
- `graph`: connected components of a bipartite graph.
"""
