"""Fragments shared by the DuckDB statements that state what each analysis returns."""


def exact_rounded_mean(expr: str, places: int) -> str:
    """Mean of non-negative values on an 8-decimal grid, rounded half up in exact integer
    arithmetic (DuckDB's decimal mean returns a double, which can miss an exact half)."""
    unit = 10 ** (8 - places)
    scaled = f"sum(round(({expr}) * 1e8)::HUGEINT)"
    n = f"count({expr})"
    return f"((2 * {scaled} + {n} * {unit}) // (2 * {n} * {unit}))::DOUBLE / {10 ** places}"
