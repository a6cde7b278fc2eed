"""Patient linkage against a union-find over all pairs of a small made-up table."""

import datetime as dt

from wardline.operators.linkage import connected_components


def _brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            ssn_a = a[2].replace("-", "") if a[2] else None
            ssn_b = b[2].replace("-", "") if b[2] else None
            same_ssn = ssn_a is not None and ssn_a == ssn_b
            same_addr = a[3] is not None and a[4] is not None and (a[3], a[4]) == (b[3], b[4])
            if same_ssn or same_addr:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r)
    result = {}
    for members in groups.values():
        head = min(members, key=lambda r: (r[1], r[0]))[0]
        for m in members:
            result[m[0]] = (head, len(members))
    return result


def test_components_match_brute_force(spark):
    d1, d2 = dt.date(1990, 1, 1), dt.date(1985, 5, 5)
    # made-up patients: a chain p1-p2 (SSN) - p3 (address) - p4 (SSN without hyphens)
    rows = [
        ("p1", 5, "111-11-1111", d1, "1 Main St"),
        ("p2", 3, "111-11-1111", d2, "2 Oak Ave"),
        ("p3", 9, None, d2, "2 Oak Ave"),
        ("p4", 1, "222222222", d2, "9 Elm"),
        ("p5", 2, "222-22-2222", None, "2 Oak Ave"),
        ("p6", 7, None, None, None),
        ("p7", 8, None, d1, None),
        ("p8", 4, "333-33-3333", d1, "1 main st"),
    ]
    df = spark.createDataFrame(rows, "patient_id string, src_order long, ssn string, birth_date date, street string")
    got = {r.patient_id: (r.person_id, r.group_size) for r in connected_components(df).collect()}
    assert got == _brute_force(rows)
    assert got["p1"] == ("p2", 3) and got["p4"] == ("p4", 2) and got["p6"] == ("p6", 1)


def test_long_chain_converges(spark):
    # made-up chain: patient i shares an SSN with i+1 when i is even, an address when i is odd
    n = 200
    rows = [(f"p{i:03d}", n - i, f"{i // 2:09d}", dt.date(1990, 1, 1), f"{(i + 1) // 2} Chain St")
            for i in range(n)]
    df = spark.createDataFrame(rows, "patient_id string, src_order long, ssn string, birth_date date, street string")
    got = {r.patient_id: (r.person_id, r.group_size) for r in connected_components(df).collect()}
    assert got == _brute_force(rows)
    assert set(got.values()) == {("p199", n)}
