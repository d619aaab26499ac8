"""Hash expressions used to shuffle fingerprints instead of wide rows or entire disclosures."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapwatch.functions.text import quoted

# Neither byte occurs in valid UTF-8, so no value can collide with the separator or null marker.
_CELL_SEPARATOR = "string(X'FE')"
_NULL_MARKER = "string(X'FF')"

# Hashes are summed as six 21-bit chunks, so up to 2^42 rows fit in a bigint without overflow.
_HASH_CHUNK_BITS = 21
_HASH_CHUNKS = [
    (lane, i * _HASH_CHUNK_BITS) for lane in ("high", "low") for i in range(3)
]


def canonical_text(columns: Sequence[str]) -> Column:
    """Serialize a row unambiguously, encoding each cell as `length:value` and null as `~`."""
    cells = (
        f"coalesce(concat(octet_length({c}), ':', {c}), '~')"
        for c in map(quoted, columns)
    )
    return F.expr(f"concat_ws('|', {', '.join(cells)})")


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the columns as a struct of the 64-bit fields `high` and `low`."""
    return hash_expressions(map(quoted, columns))


def hash_expressions(expressions: Iterable[str]) -> Column:
    """Compute `row_hash` over SQL expressions.

    Values are concatenated before hashing, which is several times faster than hashing each one.
    Also, `xxhash64` skips nulls, so it would not detect a value moving to an adjacent null column.
    """
    cells = ", ".join(
        f"coalesce(string({expr}), {_NULL_MARKER})" for expr in expressions
    )
    serialized = f"concat_ws({_CELL_SEPARATOR}, {cells})"
    return F.expr(
        f"struct(xxhash64(1, {serialized}) AS high, xxhash64(2, {serialized}) AS low)"
    )


def hash_sum(col_name: str, weight: str = "1") -> Column:
    """Aggregate row hashes, weighted by the SQL expression `weight`, into a multiset digest.

    The sum is order-independent, sensitive to duplicates and supports map-side aggregation, so a
    disclosure of any size reduces to a few numbers.
    """
    chunks = (
        f"(shiftright({col_name}.{lane}, {offset}) & {2**_HASH_CHUNK_BITS - 1})"
        for lane, offset in _HASH_CHUNKS
    )
    return _build_digest(f"sum({chunk} * {weight})" for chunk in chunks)


def merge_hash_sums(col_name: str) -> Column:
    """Merge partial `hash_sum` digests into the digest of all their rows."""
    return _build_digest(f"sum({col_name}[{i}])" for i in range(len(_HASH_CHUNKS)))


def is_zero_hash_sum(col_name: str) -> Column:
    """Return whether a signed `hash_sum` is zero, meaning both sides contain the same rows."""
    return F.expr(f"array_min({col_name}) = 0 AND array_max({col_name}) = 0")


def digest_to_hex(col_name: str) -> Column:
    """Hash a `hash_sum` digest with SHA-256 into a 64-character hex string."""
    return F.expr(f"sha2(array_join(cast({col_name} AS array<string>), ':'), 256)")


def _build_digest(sum_exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(sum_exprs)})")
