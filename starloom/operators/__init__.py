"""DataFrame-to-DataFrame operators for dimensional modelling."""

from starloom.operators.aggregates import (
    group_count_mean,
    group_salary_stats,
    labelled_counts,
    top_k,
)
from starloom.operators.dimensions import (
    distinct_members,
    min_survivor,
    seed_dimension,
    union_distinct,
)
from starloom.operators.joins import (
    band_join,
    lookup_key,
    role_playing_join,
    snowflake_join,
    without_ids,
)
from starloom.operators.keys import (
    append_new_members,
    assign_surrogate_keys,
    extend_surrogate_keys,
)
from starloom.operators.sequences import neighbour_values
from starloom.operators.quality import (
    QualityError,
    failing_values,
    null_counts,
    orphan_keys,
    repeated_keys,
    require_empty,
    row_digest,
    key_numbers,
    same_rows,
)

__all__ = [
    "QualityError",
    "append_new_members",
    "assign_surrogate_keys",
    "band_join",
    "distinct_members",
    "extend_surrogate_keys",
    "failing_values",
    "group_count_mean",
    "group_salary_stats",
    "labelled_counts",
    "lookup_key",
    "min_survivor",
    "neighbour_values",
    "null_counts",
    "orphan_keys",
    "repeated_keys",
    "require_empty",
    "role_playing_join",
    "row_digest",
    "seed_dimension",
    "key_numbers",
    "same_rows",
    "snowflake_join",
    "top_k",
    "union_distinct",
    "without_ids",
]
