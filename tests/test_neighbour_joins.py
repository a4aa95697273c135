"""The as-of join and the join of neighbouring places against plain loops over the same rows."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest

from quarry.operators import geo, payroll, relational
from tests.test_payroll import emp_df


@pytest.mark.parametrize("n", [3000, 30])
def test_last_before_with_hot_keys(spark, n):
    draw = random.Random(n)
    keys = ["hot"] * 10 + [f"k{i}" for i in range(200)] + [None]
    rows = [(i, draw.choice(keys), draw.randrange(n)) for i in range(n)]
    states = [(draw.choice(keys), t, i) for i, t in enumerate(draw.sample(range(n), n // 3))]
    got = relational.last_before(
        spark.createDataFrame(rows, "id int, who string, t int"), spark.createDataFrame(states, "whose string, t int, v int"),
        "who", "whose", ["t"], {"v": "found"}).collect()
    want = {i: max([(t2, v) for whose, t2, v in states if whose == who and who is not None and t2 < t], default=(0, None))[1]
            for i, who, t in rows}
    assert len(got) == n and {r.id: r.found for r in got} == want


def test_manager_pay_with_one_manager_on_a_third_of_the_lines(spark):
    draw = random.Random(5)
    made = []  # employee lines made up for this test
    for i in range(900):
        emp = "1" if i % 50 == 0 else f"{draw.randrange(2, 300)}"
        boss = ["1", f"{draw.randrange(1, 320)}", draw.choice(["", emp])][i % 3]
        made.append((emp, boss, draw.randrange(500, 3000)))
    made.append(("", "1", 700))
    lines = [f"{e},NAME,JOB,{m},1-1-90,{s},,10" for e, m, s in made]
    first = payroll.accepted_employee_lines(emp_df(spark, lines[:600]))
    later = payroll.accepted_employee_lines(emp_df(spark, lines[600:], "hr/updates-000-0000.csv"))
    want, seen = {}, {}
    for e, m, s in made[:-1]:
        version, pay = len(seen.get(e, [])) + 1, seen.get(m, [])
        if m:
            want[e, version] = (m, len(pay) or None, Decimal(pay[-1]) if pay else None, s > pay[-1] if pay else None)
        seen.setdefault(e, []).append(s)
    got = payroll.manager_pay_at_change(first, later).collect()
    assert len(got) == len(want)
    assert {(r.emp_id, r.version): (r.manager_id, r.manager_version, r.manager_salary, r.paid_more) for r in got} == want


@pytest.mark.parametrize("radius", [0, 150, 1000, 9000, 30000])
def test_neighbours_near_the_poles_and_the_180th_meridian(spark, radius):
    draw = random.Random(1)
    places = [("north", 90.0, 0.0), ("north too", 90.0, 120.0), ("south", -90.0, 5.0), ("east", 10.0, 180.0), ("west", 10.0, -180.0)]
    places += [(f"p{i}", draw.uniform(84, 90), draw.uniform(-180, 180)) for i in range(40)]
    places += [(f"m{i}", draw.uniform(-9, 9), draw.choice([-1, 1]) * draw.uniform(172, 180)) for i in range(60)]
    unit = {k: (math.cos(a := math.radians(lat)) * math.cos(b := math.radians(lon)), math.cos(a) * math.sin(b), math.sin(a))
            for k, lat, lon in places}
    half_line = {(a, b): min(1.0, math.dist(unit[a], unit[b]) / 2) for a in unit for b in unit if a != b}
    want = {pair for pair, half in half_line.items() if 2 * 6371 * math.asin(half) <= radius + 1e-6}
    df = spark.createDataFrame(places, "station string, lat double, lon double")
    got = [tuple(r) for r in geo.neighbours(df, "station", "lat", "lon", radius + 1e-6).collect()]
    assert len(got) == len(set(got)) and set(got) == want and (want or not radius)
