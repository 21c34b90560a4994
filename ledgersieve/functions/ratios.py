"""Percentages of two counts, using decimal arithmetic to avoid floating-point rounding errors."""


def percent_half_up(numerator: str, denominator: str, decimals: int) -> str:
    """Compute a percentage rounded half up, or null if ``denominator`` is 0."""
    return f"double(round({_percent(numerator, denominator)}, {decimals}))"


def percent_half_even(numerator: str, denominator: str, decimals: int) -> str:
    """Compute a percentage rounded half to even, or null if ``denominator`` is 0."""
    return f"double(bround({_percent(numerator, denominator)}, {decimals}))"


def _percent(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST(100 * ({numerator}) AS decimal(18, 0)), CAST({denominator} AS decimal(18, 0)))"
