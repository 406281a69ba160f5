"""Price effects and the tier index on small made-up tables, against plain versions."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tidemark.plans.price_models import price_drivers, tier_price_index

COLUMNS = (
    "card_printing_key string, price_date date, market_price decimal(12,2), days_since_set_release long, "
    "is_set_cohort_eligible boolean, rarity_tier string, printing_type string, set_id long"
)
BUCKETS = [(29, "0-29"), (89, "30-89"), (179, "90-179"), (364, "180-364"), (10**6, "365+")]


def day(n):
    return dt.date(2024, 6, 1) + dt.timedelta(days=n)


def dense_effects(rows):
    """Least-norm effects by a dense solver over every row, set intercepts taken out first."""
    rows = [r for r in rows if r[4] and r[3] is not None and r[2] > 0]
    level = lambda r: [("rarity_tier", r[5]), ("printing_type", r[6]), ("age_bucket", next(b for most, b in BUCKETS if r[3] <= most))]
    fixed = {("rarity_tier", "base"), ("printing_type", "Normal"), ("age_bucket", "0-29")}
    names = sorted({n for r in rows for n in level(r)} - fixed)
    x = np.array([[n in level(r) for n in names] for r in rows], float)
    y = np.array([math.log(r[2]) for r in rows])
    for s in {r[7] for r in rows}:
        mine = [r[7] == s for r in rows]
        x[mine] -= x[mine].mean(0)
        y[mine] -= y[mine].mean()
    effects = dict(zip(names, np.linalg.lstsq(x, y, rcond=1e-9)[0]))
    every = [n for r in rows for n in level(r)]
    return {n: (every.count(n), math.exp(effects.get(n, 0.0))) for n in set(every)}


@pytest.mark.parametrize("case", ["full rank", "tier and type always together", "one set each", "no reference level"])
def test_effects_equal_a_dense_solver(spark, case):
    rng, rows = random.Random(case), []
    for k in range(300):
        tier, kind = rng.choice(["base", "rare", "chase"]), rng.choice(["Normal", "Holofoil"])
        if case == "tier and type always together":
            kind = "Normal" if tier == "base" else "Holofoil"
        if case == "no reference level":
            tier = rng.choice(["rare", "ultra"])
        of_set = {"base": 1, "rare": 2, "chase": 3}.get(tier, 4) if case == "one set each" else rng.choice([None, 1, 2, 3])
        price = Decimal(rng.randrange(0, 5000)) / 100
        rows.append((str(k), day(k), price, rng.choice([None, 0, 29, 30, 100, 400]), rng.random() < 0.9, tier, kind, of_set))
    got = {(r["attribute"], r["level"]): (r["n_rows"], r["price_ratio"]) for r in price_drivers(spark.createDataFrame(rows, COLUMNS)).collect()}
    expected = dense_effects(rows)
    assert got.keys() == expected.keys()
    for name, (n, ratio) in expected.items():
        assert got[name] == (n, pytest.approx(ratio, rel=1e-8)), name


def test_no_rows_have_no_effects(spark):
    assert price_drivers(spark.createDataFrame([], COLUMNS)).count() == 0


def test_index_follows_the_same_printings(spark):
    series = [
        ("a", 0, 1), ("a", 1, 2), ("a", 4, 4),  # a gap loses no movement
        ("b", 1, 100), ("b", 4, 50),  # enters on day 1 and does not move the index
        ("a", 5, 4), ("a", 5, 8), ("b", 5, 0),  # repeated day: median 6; a zero price is left out
        ("z", 9, 3),
    ]
    rows = [(k, day(n), Decimal(p), 1, True, "rare" if k == "z" else "base", "Normal", 1) for k, n, p in series]
    got = [tuple(r) for r in tier_price_index(spark.createDataFrame(rows, COLUMNS)).orderBy("rarity_tier", "price_date").collect()]
    expected = [
        ("base", day(0), 1, 0, 1.0, 100.0),
        ("base", day(1), 2, 1, 2.0, 200.0),
        ("base", day(4), 2, 2, 1.0, 200.0),
        ("base", day(5), 1, 1, 1.5, 300.0),
        ("rare", day(9), 1, 0, 1.0, 100.0),
    ]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4:] for g in got] == [pytest.approx(e[4:]) for e in expected]
