"""Counts that can be published: small ones are hidden, and so are others from which they would follow.

Each total is the sum of its parts.  What is shown leaves a system of linear equations in the hidden
counts, and a hidden count follows from it if the equations fix its value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import product

TOTAL = "all"


def _sums(groups: Sequence[tuple[str, ...]]) -> list[dict[tuple[str, ...], int]]:
    """Equations over all groups: a total less its parts along one column is 0. Groups without a count are 0."""
    columns = range(len(groups[0]))
    values = [sorted({g[i] for g in groups} - {TOTAL}) for i in columns]
    present = set(groups)
    out = []
    for i in columns:
        for rest in product(*[[TOTAL, *values[j]] for j in columns if j != i]):
            def at(value: str) -> tuple[str, ...]:
                return (*rest[:i], value, *rest[i:])

            equation = {at(v): 1 for v in values[i] if at(v) in present}
            if at(TOTAL) in present:
                out.append(equation | {at(TOTAL): -1})
    return out


def _fixed(equations: Sequence[Mapping[tuple[str, ...], int]], hidden: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Hidden groups whose value the equations fix, by elimination in exact fractions."""
    solved: dict[tuple[str, ...], dict[tuple[str, ...], Fraction]] = {}  # leading group -> row in reduced form
    for equation in equations:
        row = {g: Fraction(n) for g, n in equation.items() if g in hidden}
        for lead in [g for g in row if g in solved]:
            factor = row[lead]
            for g, n in solved[lead].items():
                row[g] = row.get(g, Fraction(0)) - factor * n
        row = {g: n for g, n in row.items() if n}
        if not row:
            continue
        lead = next(iter(row))
        row = {g: n / row[lead] for g, n in row.items()}
        for other, known in solved.items():
            if factor := known.get(lead):
                solved[other] = {g: n for g in known.keys() | row.keys()
                                 if (n := known.get(g, Fraction(0)) - factor * row.get(g, Fraction(0)))}
        solved[lead] = row
    return {lead for lead, row in solved.items() if len(row) == 1}


def hidden_groups(counts: Mapping[tuple[str, ...], int], small: int = 10) -> set[tuple[str, ...]]:
    """Groups to hide so that no count from 1 to ``small`` follows from the shown ones.

    ``counts`` has a group for each combination of values, and TOTAL in a column for all of them together; one
    that is missing counts 0.  At first everything is hidden; then one count after the other is shown if that
    gives no small count away, totals and large counts first.  So no further count could be shown.
    """
    little = {g for g, n in counts.items() if 1 <= n <= small}
    if not little:
        return set()
    equations, hidden = _sums(list(counts)), set(counts)
    for group in sorted(counts.keys() - little, key=lambda g: (-g.count(TOTAL), -counts[g], g)):
        if not _fixed(equations, hidden - {group}) & little:
            hidden.remove(group)
    return hidden
