"""Column expressions used across the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation with no Python per row."""

from tipoff.functions.columns import (
    clip01,
    league_code,
    matchup_part,
    matchup_parts_ok,
    require_not_null,
    seed_code,
    seed_code_ok,
    seed_digits,
    seed_number,
    sigmoid,
    stretch,
    win_label,
)

__all__ = [
    "clip01",
    "league_code",
    "matchup_part",
    "matchup_parts_ok",
    "require_not_null",
    "seed_code",
    "seed_code_ok",
    "seed_digits",
    "seed_number",
    "sigmoid",
    "stretch",
    "win_label",
]
