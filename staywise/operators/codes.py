"""Rules that map diagnosis codes to conditions. Each code is matched independently, so code order does not matter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions.flags import like_any


class CodeRule(NamedTuple):
    """Assigns `grade` to codes matching a substring in `contains` or a suffix in `ends_with` (both space-separated)."""

    contains: str
    grade: int = 1
    ends_with: str = ""

    def matches(self, code_col: str) -> Column:
        contains_patterns = [f"%{substring}%" for substring in self.contains.split()]
        return like_any(
            code_col,
            contains_patterns + [f"%{suffix}" for suffix in self.ends_with.split()],
        )


Conditions = Mapping[str, Sequence[CodeRule]]


def condition_grades(code_col: str, conditions: Conditions) -> list[Column]:
    """Return one aggregate per condition: the grade of the first rule matched by any code in the group, or null."""
    return [
        F.coalesce(
            *(F.max(F.when(rule.matches(code_col), rule.grade)) for rule in rules)
        ).alias(name)
        for name, rules in conditions.items()
    ]


def matches_code_prefilter(code_col: str, conditions: Conditions) -> Column:
    """Return a prefilter with no false negatives. It is cheap because the rule patterns share only a few prefixes."""
    patterns = " ".join(
        f"{rule.contains} {rule.ends_with}"
        for rules in conditions.values()
        for rule in rules
    )
    return like_any(
        code_col, sorted({f"%{pattern[:2]}%" for pattern in patterns.split()})
    )
