"""Payroll parsing, reports and hierarchy walks on a small sample company."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import fields
from quarry.functions.dates import hire_date
from quarry.operators import hierarchy, payroll

# The well-known EMP and DEPT sample rows: four departments and twelve employees.
DEPTS = ["10,ACCOUNTING,NEW YORK", "20,RESEARCH,DALLAS", "30,SALES,CHICAGO", "40,OPERATIONS,BOSTON"]
EMPS = [
    "7369,SMITH,CLERK,7902,17-12月-80,800,,20",
    "7499,ALLEN,SALESMAN,7698,20-2月-81,1600,300,30",
    "7521,WARD,SALESMAN,7698,22-2月-81,1250,500,30",
    "7566,JONES,MANAGER,7839,02-4月-81,2975,,20",
    "7654,MARTIN,SALESMAN,7698,28-9月-81,1250,1400,30",
    "7698,BLAKE,MANAGER,7839,01-5月-81,2850,,30",
    "7782,CLARK,MANAGER,7839,09-6月-81,2450,,10",
    "7839,KING,PRESIDENT,,17-11月-81,5000,,10",
    "7844,TURNER,SALESMAN,7698,08-9月-81,1500,0,30",
    "7900,JAMES,CLERK,7698,03-12月-81,950,,30",
    "7902,FORD,ANALYST,7566,03-12月-81,3000,,20",
    "7934,MILLER,CLERK,7782,23-1月-82,1300,,10",
]


def emp_df(spark, values, path="hr/employees-000-0000.csv"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)],
                                 "file_path string, line_no bigint, value string")


def dept_df(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, value string")


@pytest.fixture()
def company(spark):
    accepted = payroll.accepted_employee_lines(emp_df(spark, EMPS))
    depts = payroll.parse_departments(dept_df(spark, DEPTS))
    return accepted, depts


def test_department_reports(company):
    accepted, depts = company
    total = {r.dept_id: r.total_salary for r in payroll.dept_total_salary(accepted, depts).collect()}
    assert total == {"10": 8750.0, "20": 6775.0, "30": 9400.0}
    avg = {r.dept_id: (r.headcount, r.avg_salary) for r in payroll.dept_headcount_avg_salary(accepted, depts).collect()}
    assert avg["10"] == (3, pytest.approx(2916.6666666666665))
    assert avg["20"] == (3, pytest.approx(2258.3333333333335))
    assert avg["30"] == (6, pytest.approx(1566.6666666666667))
    hire = {r.dept_id: r.earliest_hire for r in payroll.dept_earliest_hire(accepted, depts).collect()}
    assert hire == {"10": dt.date(1981, 6, 9), "20": dt.date(1980, 12, 17), "30": dt.date(1981, 2, 20)}
    city = {r.city: r.total_salary for r in payroll.city_total_salary(accepted, depts).collect()}
    assert city == {"CHICAGO": 9400.0, "DALLAS": 6775.0, "NEW YORK": 8750.0}


def test_paid_more_than_manager_returns_the_whole_answer(company):
    accepted, _ = company
    got = [(r.name, r.salary) for r in payroll.paid_more_than_manager(accepted).collect()]
    assert got == [("FORD", 3000.0)]


def test_paid_more_handles_repeats_equal_and_unknown(spark):
    # Made-up lines: an equal salary, an unknown manager, a self reference and a repeat.
    lines = ["1,TOP,X,,01-1-90,100,,1", "2,EQ,X,1,01-1-90,100,,1", "3,HI,X,1,01-1-90,150,,1",
             "3,HI,X,1,01-1-90,150,,1", "4,LOST,X,99,01-1-90,500,,1", "5,SELF,X,5,01-1-90,500,,1"]
    got = sorted(r.name for r in payroll.paid_more_than_manager(
        payroll.accepted_employee_lines(emp_df(spark, lines))).collect())
    assert got == ["HI", "HI"]


@pytest.mark.parametrize("raw,expected", [
    ("11-4-99", dt.date(1999, 4, 11)),
    ("01-1月-50", dt.date(1950, 1, 1)),
    ("31-12月-49", dt.date(2049, 12, 31)),
    ("20-2月-81", dt.date(1981, 2, 20)),
    ("5-11月-2001", dt.date(2001, 11, 5)),
    ("9-10月-01", dt.date(2001, 10, 9)),
    ("31-2月-81", None),
    ("", None),
    ("2月-81", None),
    ("1-1-123", None),
])
def test_hire_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(hire_date(F.col("raw")).alias("d")).first().d == expected


def test_hire_date_window_is_configurable(spark):
    df = spark.createDataFrame([("01-1-49",)], "raw string")
    assert df.select(hire_date(F.col("raw"), century_start=1900).alias("d")).first().d == dt.date(1949, 1, 1)


def test_ingest_rules_and_quarantine(spark):
    # Made-up lines covering each acceptance rule.
    lines = ["1,A,J,,01-1-90,100.5,x,10", "2,B,J,,01-1-90,N/A,,10", "3,C,J,,01-1-90,,,10",
             "4,D,J", "", "5,E,J,,01-1-90,-7.25,12.50,10,extra", "6,F,J,,01-1-90,1.234,,10",
             ",G,J,,01-1-90,10,,10"]
    emp = emp_df(spark, lines)
    acc = {r.line_no: r for r in payroll.accepted_employee_lines(emp).collect()}
    assert sorted(acc) == [1, 6, 8]
    assert float(acc[1].salary) == 100.5 and acc[1].commission is None
    assert float(acc[6].salary) == -7.25 and float(acc[6].commission) == 12.5
    assert acc[8].emp_id is None
    q = {r.line_no: r.reason for r in payroll.employee_quarantine(emp).collect()}
    assert q == {2: "bad_salary", 3: "bad_salary", 4: "short", 7: "bad_salary"}


def test_departments_later_line_wins_and_short_lines_quarantined(spark):
    # Made-up department lines: a repeated id, a short line, a blank line and spaces kept.
    src = ["10,A,X", "20,B", "", " 15 ,C,Y", "10,A2,Z", '30,"D, E",W']
    d = dept_df(spark, src)
    got = {r.dept_id: (r.dept_name, r.city) for r in payroll.parse_departments(d).collect()}
    assert got == {"10": ("A2", "Z"), " 15 ": ("C", "Y"), "30": ('"D', ' E"')}
    assert [r.line_no for r in payroll.department_quarantine(d).collect()] == [2]


def test_current_employees_latest_line_wins(spark):
    first = emp_df(spark, ["1,A,J,,01-1-90,100,,10", "2,B,J,,01-1-90,100,,10"], "hr/employees-000-0000.csv")
    later = emp_df(spark, ["1,A,J,,01-1-90,300,,10"], "hr/employees-001-0000.csv")
    cur = payroll.current_employees(payroll.accepted_employee_lines(first.unionByName(later)))
    got = {r.emp_id: float(r.salary) for r in cur.collect()}
    assert got == {"1": 300.0, "2": 100.0}


def test_dense_rank_and_median(spark):
    lines = [f"{i},N{i},J,,01-1-90,{s},,{d}" for i, (s, d) in
             enumerate([(100, "1"), (200, "1"), (200, "1"), (50, "1"), (10, "2"), (30, "2")])]
    cur = payroll.current_employees(payroll.accepted_employee_lines(emp_df(spark, lines)))
    ranks = {r.emp_id: r.salary_rank for r in payroll.salary_rank_in_dept(cur).collect()}
    assert ranks == {"0": 2, "1": 1, "2": 1, "3": 3, "4": 2, "5": 1}
    med = {r.dept_id: (r.n, r.median_salary) for r in payroll.median_salary_by_dept(cur).collect()}
    assert med == {"1": (4, 150.0), "2": (2, 20.0)}


def _brute_chains(emps: dict[str, str | None]):
    out = {}
    for e in emps:
        seen, cur, depth = {e}, e, 0
        while True:
            m = emps[cur]
            if m is None:
                out[e] = (depth, cur, False)
                break
            if m not in emps or m in seen:
                out[e] = (None, None, True)
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def test_chain_depth_matches_brute_force(spark):
    # Made-up hierarchy: a deep chain, a cycle, a self reference, an unknown manager, two tops.
    mgr = {"t": None, "u": None, "x": "q", "c1": "c2", "c2": "c1", "d": "c1", "s": "s"}
    for i in range(1, 40):
        mgr[f"n{i}"] = "t" if i == 1 else f"n{i - 1}"
    mgr["w"] = "u"
    lines = [f"{e},N,J,{m or ''},01-1-90,{10 + i},,1" for i, (e, m) in enumerate(mgr.items())]
    cur = payroll.current_employees(payroll.accepted_employee_lines(emp_df(spark, lines)))
    got = {r.emp_id: (r.depth, r.top_emp_id, r.broken) for r in hierarchy.management_chain_depth(cur).collect()}
    assert got == _brute_chains(mgr)

    salary = {e: 10 + i for i, e in enumerate(mgr)}
    chains = _brute_chains(mgr)
    want: dict[str, list] = {}
    for e, (depth, _top, broken) in chains.items():
        if broken:
            continue
        m = mgr[e]
        while m is not None:
            want.setdefault(m, [0, 0])
            want[m][0] += 1
            want[m][1] += salary[e]
            m = mgr[m]
    sub = {r.emp_id: [r.n_below, r.salary_below] for r in hierarchy.manager_subtree_salary(cur).collect()}
    assert sub == {k: [v[0], float(v[1])] for k, v in want.items()}


def test_direct_reports_and_unknown_departments(company):
    accepted, depts = company
    cur = payroll.current_employees(accepted)
    rep = {r.manager_id: (r.n_reports, r.reports_salary, r.known) for r in payroll.direct_report_counts(cur).collect()}
    assert rep["7698"] == (5, 6550.0, True) and rep["7839"] == (3, 8275.0, True)
    assert payroll.employees_unknown_department(cur, depts).count() == 0
    assert [r.dept_id for r in payroll.departments_without_employees(cur, depts).collect()] == ["40"]
    top = payroll.top_earners_by_dept(cur, depts, k=1).collect()
    assert sorted((r.dept_id, r.name) for r in top) == [("10", "KING"), ("20", "FORD"), ("30", "BLAKE")]


def test_employee_line_defects(spark):
    # Made-up lines, one per defect.
    lines = ["", "1,A", "2,B,J,,01-1-90,x,,10", ",C,J,,01-1-90,1,,10", "3,D,J,,01-1-90,1,,99",
             "4,E,J,,31-2-90,1,,10", "5,F,J,77,01-1-90,1,,10", "6,G,J,5,01-1-90,1,,10"]
    depts = payroll.parse_departments(dept_df(spark, ["10,X,Y"]))
    got = {r.reason: r.n for r in payroll.employee_line_defects(emp_df(spark, lines), depts).collect()}
    assert got == {"blank": 1, "short": 1, "bad_salary": 1, "no_emp_id": 1, "unknown_department": 1,
                   "bad_hire_date": 1, "unknown_manager": 1, "ok": 1}


def test_join_departments_missing_modes(spark):
    emp = payroll.accepted_employee_lines(emp_df(spark, ["1,A,J,,01-1-90,10,,10", "2,B,J,,01-1-90,10,,99"]))
    depts = payroll.parse_departments(dept_df(spark, ["10,X,Y"]))
    assert payroll.join_departments(emp, depts).count() == 1
    kept = {r.emp_id: r.city for r in payroll.join_departments(emp, depts, "keep").collect()}
    assert kept == {"1": "Y", "2": None}
    with pytest.raises(Exception, match="unknown department"):
        payroll.join_departments(emp, depts, "error").select("emp_id").collect()


def test_positions_split_a_hot_group_exactly(spark):
    import random

    from quarry.operators import relational

    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 5000)) for _ in range(20000)] + [("cold", rnd.randint(0, 50)) for _ in range(9)]
    df = spark.createDataFrame(rows, "g string, v int")
    freq = df.groupBy("g", "v").count().withColumnRenamed("count", "c")
    got = {(r.g, r.v): (r._before, r._distinct_before, r._total, r._n_distinct)
           for r in relational.value_positions(freq, ["g"], "v", "c", buckets=16).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for gg, v in rows if gg == g)
        distinct = sorted(set(vals))
        for i, v in enumerate(distinct):
            assert got[(g, v)] == (sum(1 for x in vals if x < v), i, len(vals), len(distinct))
    med = {r.g: r.m for r in relational.exact_median(df, ["g"], "v", "n", "m").collect()}
    hot = sorted(v for gg, v in rows if gg == "hot")
    assert med["hot"] == (hot[9999] + hot[10000]) / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_split_join_equals_the_plain_join(spark, how):
    from quarry.operators import relational

    # Made-up rows: key "hot" holds most of the left side; some keys have no match.
    left = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(50)] + [(None, 7)],
        "lk string, lv int")
    right = spark.createDataFrame([("hot", 100)] + [(f"k{i}", i * 2) for i in range(0, 50, 2)], "rk string, rv int")
    cond = F.col("lv") > F.col("rv")
    got = relational.skew_split_join(left, right, "lk", "rk", how, condition=cond)
    want = left.join(right, (F.col("lk") == F.col("rk")) & cond, how)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert relational.hot_keys(left, "lk") != []


def test_amounts_and_dates_refuse_a_trailing_carriage_return(spark):
    row = spark.createDataFrame([("100\r", "20-2月-81\r")], "a string, d string")
    assert tuple(row.select(fields.amount(F.col("a")), hire_date("d")).first()) == (None, None)


def test_mean_salary_is_not_rounded(spark):
    rows = spark.createDataFrame([("clerk", Decimal("0.01")), ("clerk", Decimal("0")), ("clerk", Decimal("0"))], "job string, salary decimal(18,2)")
    assert payroll.job_salary_stats(rows).first().avg_salary == 0.01 / 3


def test_current_employee_reports_on_hand_worked_values(company):
    accepted, depts = company
    current = payroll.current_employees(accepted)
    pay = sorted(tuple(r) for r in payroll.dept_total_compensation(current, depts).collect())
    assert pay == [("10", 3, 8750.0, 0.0, 8750.0), ("20", 3, 6775.0, 0.0, 6775.0), ("30", 6, 9400.0, 2200.0, 11600.0)]
    hires = sorted(tuple(r) for r in payroll.hires_by_year_and_dept(current).collect())
    assert hires == [(1980, "20", 1), (1981, "10", 2), (1981, "20", 2), (1981, "30", 6), (1982, "10", 1)]
    jobs = {r.job: (r.n, r.min_salary, r.max_salary, r.avg_salary) for r in payroll.job_salary_stats(current).collect()}
    assert jobs == {
        "ANALYST": (1, 3000, 3000, 3000.0), "PRESIDENT": (1, 5000, 5000, 5000.0), "SALESMAN": (4, 1250, 1600, 1400.0),
        "CLERK": (3, 800, 1300, pytest.approx(3050 / 3)), "MANAGER": (3, 2450, 2975, pytest.approx(8275 / 3))}


def test_duplicate_employee_ids_tell_copies_from_changes(spark):
    lines = [*EMPS, EMPS[1], EMPS[0].replace(",800,", ",900,")]
    got = payroll.duplicate_employee_ids(payroll.accepted_employee_lines(emp_df(spark, lines))).collect()
    assert sorted(tuple(r) for r in got) == [("7369", 2, 2, True), ("7499", 2, 1, False)]
