"""SQL expression builders for per-row array operations using built-in functions."""

from __future__ import annotations

_BLOCK_SIZE = 128


def let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating it once even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running_totals_sql(array_sql: str) -> str:
    """Build SQL for an integer array's prefix sums, computed in blocks for speed on long arrays."""

    def sum_slice(items: str, start: str, length: str | int) -> str:
        return f"aggregate(slice({items}, {start}, {length}), 0, (a, b) -> a + b)"

    block_sum = sum_slice("items", "first", _BLOCK_SIZE)
    block_sums = (
        f"transform(sequence(1, size(items) + 1, {_BLOCK_SIZE}), first -> {block_sum})"
    )
    previous_blocks_sum = sum_slice("blocks", "1", f"int(at div {_BLOCK_SIZE})")
    partial_block_sum = sum_slice(
        "items", f"at - at % {_BLOCK_SIZE} + 1", f"at % {_BLOCK_SIZE} + 1"
    )
    prefix_sums = (
        f"transform(items, (item, at) -> {previous_blocks_sum} + {partial_block_sum})"
    )
    return let_sql("items", array_sql, let_sql("blocks", block_sums, prefix_sums))
