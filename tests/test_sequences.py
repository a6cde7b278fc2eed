"""Common procedure sequences against counting every subsequence."""

from collections import Counter
from itertools import combinations

from tests.builders import table, ts
from tests.compare import data_dir
from wardline.plans import stays


def _expected(lists):
    found = Counter()
    for codes in lists:
        found.update({tuple(codes[i] for i in at) for n in range(2, len(codes) + 1) for at in combinations(range(len(codes)), n)})
    needed = max(5, -(-len(lists) * 2 // 100))
    return {s: n for s, n in found.items() if n >= needed}


def test_small_table(spark, tmp_path):
    """Invented stays: repeats count as repeats, null codes and other classes don't count, order is the export's."""
    lists = [["a", "b", "a"]] * 5 + [["b", "a", "a", "c"]] * 4 + [["a"], ["c", "b", "a", "b", "a", "c", "d"]]
    encounters = [dict(encounter_id=f"e{i}", src_order=i, encounter_class="inpatient", exported_at=ts("2020-01-01T00:00:00Z"))
                  for i in range(len(lists))]
    encounters.append(dict(encounters[0], encounter_id="out", encounter_class="outpatient"))
    rows = [dict(encounter_id=f"e{i}", code=c) for i, codes in enumerate(lists) for c in [None, *codes]]
    rows += [dict(encounter_id="out", code="a"), dict(encounter_id="out", code="b"), dict(encounter_id=None, code="b")]
    for i, r in enumerate(rows):
        r["src_order"] = i * 3000
    table(spark, "encounters", encounters).write.parquet(f"{tmp_path}/encounters.parquet")
    table(spark, "procedures", rows[::-1]).repartition(3).write.parquet(f"{tmp_path}/procedures.parquet")
    got = stays.procedure_sequences(spark, str(tmp_path)).collect()
    assert {tuple(r.sequence): r.stays for r in got} == _expected(lists) and len(got) == len(_expected(lists))


def test_stored_tables_obey_the_law(spark):
    got = {tuple(r.sequence): r.stays for r in stays.procedure_sequences(spark, data_dir("sf0.01")).collect()}
    assert got
    for sequence, n in got.items():
        for part in combinations(sequence, len(sequence) - 1):
            assert len(part) < 2 or got[part] >= n
