"""Column expressions used by the operators."""

from kontoflow.functions.ledger_fields import (
    comma_cents,
    field,
    first_word,
    german_amount,
    is_ddmmyyyy,
    month_start,
    normalized_word,
    parse_ddmmyyyy,
    split_fields,
)
from kontoflow.functions.text import (
    bucket,
    run_counts,
    run_ends,
    sorted_buckets,
    java_bytes_hash,
    java_string_hash,
    split_of,
    split_threshold,
    tokens,
)

__all__ = [
    "bucket",
    "run_counts",
    "run_ends",
    "sorted_buckets",
    "comma_cents",
    "field",
    "first_word",
    "german_amount",
    "is_ddmmyyyy",
    "java_bytes_hash",
    "java_string_hash",
    "month_start",
    "normalized_word",
    "parse_ddmmyyyy",
    "split_fields",
    "split_of",
    "split_threshold",
    "tokens",
]
