"""SQL text of equivalent queries that the tests run to check the DataFrame jobs.

The checks run in an embedded SQL engine over the same tables; these helpers
spell the shared rules (exact half-up rounding, popularity tiers) once.
"""


def half_up_sql(numerator: str, denominator: str, places: int) -> str:
    """SQL for numerator / denominator rounded half away from zero, NULL on a zero denominator."""
    scale = 10 ** places
    n = f"cast({numerator} as hugeint)"
    m = f"cast({denominator} as hugeint)"
    return (
        f"(case when {m} is null or {m} = 0 then null else "
        f"cast(sign({n}) * sign({m}) * ((2 * abs({n}) * {scale} + abs({m})) // (2 * abs({m}))) as double)"
        f" / {scale} end)"
    )


def tier_sql(stars: str = "stars") -> str:
    return (
        f"(case when {stars} >= 10000 then 'very-popular' when {stars} >= 1000 then 'popular' "
        f"when {stars} >= 100 then 'growing' else 'niche' end)"
    )


def hundredths_sql(pct: str) -> str:
    return f"cast(round({pct} * 100) as bigint)"
