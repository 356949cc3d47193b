"""Groups that hide individuals. The people are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from starloom.operators.anonymity import anonymous_groups


def cuttable(rows, k):
    """Whether some single cut leaves k people on both sides."""
    for c in range(1, len(rows[0])):
        for v in {r[c] for r in rows}:
            sides = [{r[0] for r in rows if (r[c] <= v) == low} for low in (True, False)]
            if min(map(len, sides)) >= k:
                return True
    return False


@pytest.mark.parametrize("fits", [500_000, 60])
def test_groups_are_safe_and_cannot_be_cut(spark, fits):
    rng = random.Random(6)
    day = dt.date(2000, 1, 1)
    rows = [(rng.randrange(150), rng.randrange(4), day + dt.timedelta(rng.randrange(900))) for _ in range(400)]
    rows += [(p, 9, day) for p in range(200, 290)]  # alike: no cut parts them
    df = spark.createDataFrame(rows, "who int, place int, day date")
    got = anonymous_groups(df, "who", ["place", "day"], k=7, fits=fits).collect()
    assert sorted((r["who"], r["place"], r["day"]) for r in got) == sorted(rows)
    groups = defaultdict(list)
    for r in got:
        assert r["place_from"] <= r["place"] <= r["place_to"] and r["day_from"] <= r["day"] <= r["day_to"]
        groups[r["place_from"], r["place_to"], r["day_from"], r["day_to"]].append((r["who"], r["place"], r["day"]))
    assert len(groups) > 10
    for (p0, p1, d0, d1), members in groups.items():
        assert len({m[0] for m in members}) >= 7 and not cuttable(members, 7)
        assert len(members) == sum(p0 <= p <= p1 and d0 <= d <= d1 for _, p, d in rows)


def test_too_few_people_give_nothing(spark):
    df = spark.createDataFrame([(1, 5), (1, 6), (2, 7)], "who int, place int")
    assert anonymous_groups(df, "who", ["place"], k=3).count() == 0
    assert anonymous_groups(df, "who", ["place"], k=2).count() == 3
