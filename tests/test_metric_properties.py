"""Movement metrics against a brute-force computation, for random series and partitionings."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.series import movement_metrics

D0 = dt.date(2024, 1, 1)


def pct(a: Decimal, b: Decimal):
    if b is None or b == 0:
        return None
    return float((Decimal(100) * (a - b) / b).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def brute_force(rows):
    """Per series, walk the observations in date order and compute every metric directly."""
    out = {}
    for key in {k for k, _, _ in rows}:
        series = sorted((d, p) for k, d, p in rows if k == key)
        for i, (d, p) in enumerate(series):
            prev = series[i - 1] if i >= 1 else None
            week = series[i - 7] if i >= 7 else None
            last7 = [q for _, q in series[max(0, i - 6) : i + 1]]
            last30 = [q for _, q in series[max(0, i - 29) : i + 1]]
            peak = max(q for _, q in series[: i + 1])
            gap = (d - prev[0]).days if prev else None
            out[(key, d)] = (
                prev[1] if prev else None,
                week[1] if week else None,
                float(sum(last7)) / len(last7),
                float(sum(last30)) / len(last30),
                peak,
                i + 1,
                pct(p, prev[1]) if prev and gap == 1 else None,
                pct(p, week[1]) if week and (d - week[0]).days == 7 else None,
                pct(p, peak),
                bool(prev and prev[1] >= 1),
                gap,
                gap == 1,
            )
    return out


cents = st.integers(min_value=0, max_value=5000)
series = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=60), cents),
    min_size=1,
    max_size=60,
    unique_by=lambda t: (t[0], t[1]),
)

COLUMNS = [
    "prev_day_price", "prev_week_price", "moving_avg_7d", "moving_avg_30d", "running_peak_price",
    "observation_number", "pct_change_1d", "pct_change_7d", "pct_below_running_peak",
    "is_move_material", "days_since_prev_observation", "is_consecutive_day",
]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series, st.integers(min_value=1, max_value=7))
def test_metrics_match_brute_force(spark, raw, partitions):
    rows = [(k, D0 + dt.timedelta(days=d), Decimal(c) / 100) for k, d, c in raw]
    df = spark.createDataFrame(rows[::-1], "card_printing_key string, price_date date, market_price decimal(12,2)")
    got = {
        (r["card_printing_key"], r["price_date"]): tuple(r[c] for c in COLUMNS)
        for r in movement_metrics(df.repartition(partitions)).collect()
    }
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        have = got[key]
        for name, h, w in zip(COLUMNS, have, want):
            if isinstance(w, float) and h is not None:
                assert abs(h - w) <= 1e-9 * max(1.0, abs(w)), (key, name, h, w)
            else:
                assert h == w, (key, name, h, w)
