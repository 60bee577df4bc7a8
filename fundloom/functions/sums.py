"""Order-independent sums of monetary amounts and fund units."""

from __future__ import annotations


def exact_sum(value: str, over: str = "") -> str:
    """Sum `value` to nine decimal places, returning 0 for no rows. Pass an OVER clause as `over` for a window sum.

    Integer parts and billionths are summed separately. Both are integers, which doubles add exactly, so
    offsetting purchases and sales net to exactly 0. A decimal sum would be far slower and could overflow.
    """
    integer_part = f"rint({value})"
    billionths = f"rint((({value}) - rint({value})) * 1e9)"
    return f"coalesce(round(sum({integer_part}) {over} + sum({billionths}) {over} / 1e9, 9), 0D)"


def round_half_up(value: str, scale: int) -> str:
    """Round to `scale` decimals with ties away from zero, even if floating-point error left a tie slightly short."""
    return f"round(round({value}, 9), {scale})"


def sum_where(condition: str, value: str = "amount") -> str:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return f"coalesce(sum(if({condition}, {value}, 0D)), 0D)"
