"""Column expressions for course weeks and for sets of days stored as bitmasks.

The calendar is split into 64-day blocks, and a set of days within one block
is a ``bigint`` with one bit per day. Masks are merged with ``bit_or`` and
counted with ``bit_count``. An exact distinct count of days therefore needs only
fixed-width aggregates, which can be partially aggregated before the shuffle and merged across loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, shiftright, transform

MASK_BITS = 64


def course_week(day_col: str) -> Column:
    """Return the course week of a day; day -1 is in week -1."""
    return expr(f"int(floor(`{day_col}` / 7))")


def day_block(day_col: str) -> Column:
    """Return the index of the 64-day block that contains the day."""
    return shiftright(day_col, 6)


def bit_mask(position_col: str) -> Column:
    """Return a mask with only the bit at ``position_col`` modulo 64 set."""
    return expr(f"shiftleft(1L, pmod(`{position_col}`, {MASK_BITS}))")


def set_bit_positions(mask_col: str) -> Column:
    """Return the positions of the mask's set bits in ascending order."""
    return expr(
        f"filter(sequence(0, {MASK_BITS - 1}), position -> getbit(`{mask_col}`, position) = 1)"
    )


def decode_day_mask(block_col: str, mask_col: str) -> Column:
    """Decode a block's mask into an ascending array of days."""
    return transform(
        set_bit_positions(mask_col),
        lambda position: col(block_col) * MASK_BITS + position,
    )


def merge_masks_sql(left_masks: str, right_masks: str) -> str:
    """Return SQL for the union of two sets of days, each stored as a block-to-mask map."""
    return f"map_zip_with({left_masks}, {right_masks}, (block, one, other) -> coalesce(one, 0) | coalesce(other, 0))"


def count_days_sql(masks: str) -> str:
    """Return SQL for the number of days in a block-to-mask map."""
    return f"aggregate(map_values({masks}), 0L, (days, mask) -> days + bit_count(mask))"


def max_day_sql(masks: str) -> str:
    """Return SQL for the latest day in a block-to-mask map."""
    last_block = f"array_max(map_keys({masks}))"
    return f"{last_block} * {MASK_BITS} + (length(bin({masks}[{last_block}])) - 1)"
