"""City repair against comparing every text with every known city."""

import random

from tests.compare import data_dir
from wardline.operators import cities, enrich
from wardline.plans import selection


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _nearest(texts, table):
    known = {}
    for order, city, county in sorted(table):
        known[city.strip(" ").upper()] = county
    out = {}
    for text in texts:
        key = text.strip(" ").upper()
        near = sorted((_edits(key, k), k) for k in known if abs(len(k) - len(key)) <= 2)
        near = [n for n in near if n[0] <= (2 if len(key) >= 8 else 1)]
        clear = near and (len(near) == 1 or near[0][0] < near[1][0])
        out[text] = (near[0][1], near[0][0], known[near[0][1]]) if clear else (None, None, None)
    return out


def _got(df):
    rows = df.collect()
    assert len({r.city for r in rows}) == len(rows)
    return {r.city: tuple(r)[1:] for r in rows}


def test_variants_find_their_city(spark):
    table = [(1, "Delano", "Kern"), (2, "Milano", "Old"), (3, " milano ", "New"), (4, "Santa Rosa", "Sonoma"), (5, "Ío", "Short"),
             (6, "San Mateo", "San Mateo"), (7, "San Matea", "Other")]
    rng = random.Random(5)
    texts = {"", " ", "x", "delano", " DELANO  ", "Dolano", "Melano", "San Mate", "Io", "ío", "y" * 5000, "Sánta Rosa"}
    for _, city, _ in table:
        for _ in range(40):
            letters = list(city)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "N"])
            texts.add("".join(letters))
    city_county = spark.createDataFrame(table, "src_order long, city string, county string")
    given = spark.createDataFrame([(t,) for t in texts] + [(None,), ("x",)], "city string")
    assert _got(cities.nearest_cities(given, city_county)) == _nearest(texts, table)
    assert _got(cities.nearest_cities(given, city_county.limit(0))) == dict.fromkeys(texts, (None, None, None))


def test_stored_tables(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        read = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("patients", "organizations", "city_county")}
        texts = {r.city for t in ("patients", "organizations") for r in read[t].select("city").distinct().collect()} - {None}
        table = [tuple(r) for r in read["city_county"].select("src_order", "city", "county").collect()]
        assert _got(selection.misspelled_city_repair(spark, folder)) == _nearest(texts, table)


def test_repaired_cities_reach_the_county_lookup(spark):
    table = spark.createDataFrame([(1, "Delano", "Kern"), (2, "Fresno", "Fresno")], "src_order long, city string, county string")
    given = spark.createDataFrame([("delanno",), ("FRESNO",), ("Nowhere",)], "city string")
    lookup = cities.forgiving_city_lookup(given, table)
    coded = {r.city: r.code for r in enrich.with_city_county(given, "city", "code", lookup).collect()}
    assert coded == {"delanno": "15", "FRESNO": "10", "Nowhere": "19"}
