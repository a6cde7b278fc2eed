"""Hidden counts against linear algebra over the whole table."""

import random
from itertools import product

import numpy as np
import pytest

from tests.compare import data_dir
from wardline.operators.disclosure import TOTAL, hidden_groups
from wardline.plans import reports


def _follows(counts, hidden):
    """Hidden groups whose count is fixed by the shown ones: those that no solution of the sums can move."""
    values = [sorted({g[i] for g in counts}) for i in range(len(next(iter(counts))))]
    cells = [c for c in product(*[[v for v in own if v != TOTAL] for own in values]) if c in counts]
    # each group is a sum of cells; what is shown restricts how the cells can move
    sums = {g: np.array([all(v in (TOTAL, c) for v, c in zip(g, cell)) for cell in cells], float) for g in counts}
    shown = [sums[g] for g in counts if g not in hidden]
    rank = np.linalg.matrix_rank(np.array(shown)) if shown else 0
    return {g for g in hidden if np.linalg.matrix_rank(np.array([*shown, sums[g]])) == rank}


def _check(counts, hidden):
    small = {g for g, n in counts.items() if n <= 10}
    assert small <= hidden <= set(counts)
    assert not _follows(counts, hidden) & small
    for group in hidden - small:
        assert _follows(counts, hidden - {group}) & small, group


def _table(cells):
    counts = {}
    for cell, n in cells.items():
        for group in product(*[(v, TOTAL) for v in cell]):
            counts[group] = counts.get(group, 0) + n
    return counts


@pytest.mark.parametrize("seed", range(12))
def test_no_small_count_follows_and_nothing_more_is_hidden(seed):
    rng = random.Random(seed)
    cells = {c: rng.choice([0, 1, 4, 12, 30, 500]) for c in product("FMU", ("R1", "R2", "R5", "99")[:2 + seed % 3], ("E1", "E2"))}
    counts = _table({c: n for c, n in cells.items() if n})
    _check(counts, hidden_groups(counts))


def test_plain_cases():
    assert hidden_groups(_table({("F", "R1"): 50, ("M", "R1"): 60})) == set()
    # one small count in a row: its neighbour hides it
    counts = _table({("F",): 3, ("M",): 40, ("U",): 50})
    assert hidden_groups(counts) == {("F",), ("M",)}
    assert hidden_groups({}) == set()


def test_stored_tables(spark):
    for scale in ("sf0.01", "odd"):
        rows = reports.publishable_discharge_counts(spark, data_dir(scale)).collect()
        assert len({(r.sex, r.race1, r.ethncty) for r in rows}) == len(rows)
        shown = {(r.sex, r.race1, r.ethncty): r.discharges for r in rows}
        assert all(n is None or n > 10 for n in shown.values())
