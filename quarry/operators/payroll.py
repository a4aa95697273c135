"""Payroll operators over raw employee and department lines.

Employee lines: ``emp_id,name,job,manager_id,hire_date,salary,commission,dept_id``.
Department lines: ``dept_id,dept_name,city``.  Both are headerless and
unquoted: fields come from a split on every comma, are never trimmed, and ids
stay text (``010`` is not ``10``).

Two employee views are used:

* **accepted lines** (:func:`accepted_employee_lines`) - every line with eight
  fields and a readable salary; the classic department reports count these,
  repeats included.
* **current employees** (:func:`current_employees`) - one row per ``emp_id``,
  the line last in (``file_path``, ``line_no``) order winning.

Departments form a small lookup table and are joined through a size-checked
broadcast; everything grouped by department or manager relies on partial
aggregation so that a very large department is pre-aggregated in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import dates, fields as fx
from quarry.operators import relational
from quarry.session import checkpoint_root
from quarry.sources.text import split_delimited

EMPLOYEE_FIELDS = [
    "emp_id", "name", "job", "manager_id", "hire_date_raw", "salary_text", "commission_text", "dept_id",
]
DEPT_FIELDS = ["dept_id", "dept_name", "city"]
CURRENT_COLUMNS = [
    "emp_id", "file_path", "line_no", "name", "job", "manager_id", "hire_date_raw", "hire_date",
    "salary", "commission", "dept_id",
]


# --------------------------------------------------------------------------
# Departments
# --------------------------------------------------------------------------


def _dept_split(dept_lines: DataFrame) -> DataFrame:
    parts = fx.split_fields("value", ",")
    return dept_lines.filter(F.col("value") != "").select(
        "line_no", "value", F.size(parts).alias("n_fields"),
        *[fx.raw_field(parts, i + 1).alias(n) for i, n in enumerate(DEPT_FIELDS)],
    )


def parse_departments(dept_lines: DataFrame) -> DataFrame:
    """One row per ``dept_id``, the line with the highest ``line_no`` winning.

    Lines with fewer than three fields are left out (see :func:`department_quarantine`).
    """
    used = _dept_split(dept_lines).filter(F.col("n_fields") >= 3)
    return relational.latest_per_key(used, ["dept_id"], ["line_no"], ["dept_name", "city"]).select(
        *DEPT_FIELDS
    )


def department_quarantine(dept_lines: DataFrame) -> DataFrame:
    """Non-blank department lines with fewer than three fields."""
    return (
        _dept_split(dept_lines)
        .filter(F.col("n_fields") < 3)
        .select("line_no", "value", F.lit("short").alias("reason"))
    )


# --------------------------------------------------------------------------
# Employee lines
# --------------------------------------------------------------------------


def _employee_split(emp_lines: DataFrame) -> DataFrame:
    """The fields of each line; lines that were read as fields already stay as they are."""
    if "n_fields" in emp_lines.columns:
        return emp_lines
    return split_delimited(emp_lines, EMPLOYEE_FIELDS, ",", keep=["file_path", "line_no"])


def _rejection(n_fields: Column, salary_text: Column) -> Column:
    return (
        F.when(n_fields < 8, F.lit("short"))
        .when(~fx.is_amount(salary_text), F.lit("bad_salary"))
    )


def accepted_employee_lines(emp_lines: DataFrame, century_start: int = dates.DEFAULT_CENTURY_START) -> DataFrame:
    """Typed rows of every non-blank line with eight fields and a readable salary."""
    split = _employee_split(emp_lines).filter(F.col("value") != "")
    ok = split.filter(_rejection(F.col("n_fields"), F.col("salary_text")).isNull())
    return ok.select(
        "file_path", "line_no", "emp_id", "name", "job", "manager_id", "hire_date_raw",
        dates.hire_date(F.col("hire_date_raw"), century_start).alias("hire_date"),
        F.col("salary_text").try_cast(fx.AMOUNT_TYPE).alias("salary"),
        fx.amount(F.col("commission_text")).alias("commission"),
        "dept_id",
        "value",
    )


def employee_quarantine(emp_lines: DataFrame) -> DataFrame:
    """Non-blank lines that are short or carry a bad salary, with a reason."""
    split = _employee_split(emp_lines).filter(F.col("value") != "")
    return split.select(
        "file_path", "line_no", "value",
        _rejection(F.col("n_fields"), F.col("salary_text")).alias("reason"),
    ).filter(F.col("reason").isNotNull())


INGEST_COLUMNS = [
    "file_path", "line_no", "emp_id", "name", "job", "manager_id", "hire_date_raw",
    "hire_date", "salary", "commission", "dept_id",
]


def employee_lines_ingest(emp_lines: DataFrame) -> DataFrame:
    return accepted_employee_lines(emp_lines).select(*INGEST_COLUMNS)


def parse_hire_dates(emp_lines: DataFrame, century_start: int = dates.DEFAULT_CENTURY_START) -> DataFrame:
    return accepted_employee_lines(emp_lines, century_start).select(
        "file_path", "line_no", "hire_date_raw", "hire_date"
    )


def current_employees(accepted: DataFrame) -> DataFrame:
    """One row per non-NULL ``emp_id``: the line last in (``file_path``, ``line_no``) order."""
    keyed = accepted.filter(F.col("emp_id").isNotNull())
    values = [c for c in CURRENT_COLUMNS if c not in ("emp_id", "file_path", "line_no")]
    return relational.latest_per_key(keyed, ["emp_id"], ["file_path", "line_no"], values).select(
        *CURRENT_COLUMNS
    )


TRACKED_FIELDS = ["name", "job", "manager_id", "hire_date", "salary", "commission", "dept_id"]


ARRIVAL = ["file_path", "line_no", "_delivery"]


def _deliveries(first: DataFrame, later: DataFrame) -> DataFrame:
    """The accepted lines with an ``emp_id``; at the same file and line the later delivery is later."""
    both = first.withColumn("_delivery", F.lit(0)).unionByName(later.withColumn("_delivery", F.lit(1)))
    return both.filter(F.col("emp_id").isNotNull())


def employee_history(first: DataFrame, later: DataFrame) -> DataFrame:
    """Every accepted version of each employee in arrival order, with the fields that changed.

    Takes the accepted lines of the first delivery and of the later ones.
    Versions count from 1 per ``emp_id`` in the order of file and line; at the
    same place the later delivery is later.  ``changed`` is NULL for version 1.
    Lines without an ``emp_id`` are left out.
    """
    arrival = Window.partitionBy("emp_id").orderBy(*ARRIVAL)
    before = F.lag(F.struct(*TRACKED_FIELDS)).over(arrival)
    versions = _deliveries(first, later).withColumns(
        {"version": F.row_number().over(arrival).cast("bigint"), "_before": before})
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in TRACKED_FIELDS]
    return versions.select(
        "emp_id", "version", "file_path", "line_no", *TRACKED_FIELDS,
        F.when(F.col("version") > 1, F.array_compact(F.array(*differs))).alias("changed"),
    )


def manager_pay_at_change(first: DataFrame, later: DataFrame) -> DataFrame:
    """Every version of an employee with a manager, and the manager's version in force when it arrived.

    Takes the accepted lines of the first delivery and of the later ones, and
    numbers versions as :func:`employee_history` does.  The manager's version is
    the last one to arrive before this one; one's own manager is compared with
    one's previous version.  It is NULL, with ``manager_salary`` and ``paid_more``,
    for a manager who is unknown or arrives later.
    """
    checkpoint_root(first.sparkSession)
    lines = _deliveries(first, later).select("emp_id", *ARRIVAL, "manager_id", "salary")
    # Stored, since the join reads the versions several times: as both sides, and to find managers of very many.
    versions = relational.number_in_order(lines, "emp_id", ARRIVAL, "version").checkpoint()
    managed = versions.filter(F.col("manager_id").isNotNull())
    found = relational.last_before(
        managed, versions, "manager_id", "emp_id", ARRIVAL, {"version": "manager_version", "salary": "manager_salary"})
    return found.select(
        "emp_id", "version", "salary", "manager_id", "manager_version", "manager_salary",
        (F.col("salary") > F.col("manager_salary")).alias("paid_more"),
    )


def delivery_ledger(first_lines: DataFrame, later_lines: DataFrame) -> DataFrame:
    """What each delivered file added, changed, repeated or got wrong, and headcount and payroll after it.

    Takes the raw lines of the first delivery and of the later ones.  Files count
    as delivered in the order of their paths, and versions are those of
    :func:`employee_history`.  A rejected line gives no version: it is short, has a
    bad salary or no ``emp_id``.  A file of empty lines keeps its row.
    """
    checkpoint_root(first_lines.sparkSession)
    now = F.struct(*TRACKED_FIELDS).alias("_now")
    # Stored, since the join reads the versions several times.
    versions = _deliveries(accepted_employee_lines(first_lines), accepted_employee_lines(later_lines)).select(
        "emp_id", *ARRIVAL, now).checkpoint()
    compared = relational.last_before(versions, versions, "emp_id", "emp_id", ARRIVAL, {"_now": "_before"})
    new, same = F.col("_before").isNull(), F.col("_now").eqNullSafe(F.col("_before"))
    paid = F.sum(F.col("_now.salary") - F.coalesce("_before.salary", F.lit(0).cast(fx.AMOUNT_TYPE)))
    effects = compared.groupBy("file_path").agg(
        F.count_if(new).alias("n_new"), F.count_if(~new & ~same).alias("n_changed"), F.count_if(same).alias("n_unchanged"),
        paid.alias("_paid"))
    files = first_lines.select("file_path", "value").unionByName(later_lines.select("file_path", "value")).groupBy(
        "file_path").agg(F.count_if(F.col("value") != "").alias("n_lines"))
    counts = ["n_new", "n_changed", "n_unchanged"]
    # Stored too: a row per file, read to cut the files into ranges and to sum over them.
    ledger = files.join(effects, "file_path", "left").fillna(0, counts).withColumns(
        {"_paid": F.coalesce("_paid", F.lit(0)), "_all": F.lit(0)}).checkpoint()
    summed = relational.running_sums(ledger, "_all", ["file_path"], {"n_new": "headcount_after", "_paid": "payroll_after"})
    return summed.select(
        "file_path", "n_lines", (F.col("n_lines") - F.col("n_new") - F.col("n_changed") - F.col("n_unchanged")).alias("n_rejected"),
        *counts, "headcount_after", F.col("payroll_after").cast("double").alias("payroll_after"),
    )


def payroll_change(first: DataFrame, later: DataFrame, depts: DataFrame) -> DataFrame:
    """Headcount and salaries of each department before and after the later deliveries.

    Takes the accepted lines of the first delivery and of the later ones.  An
    employee counts where the last version before or after says; later lines may
    move people, so a department can lose some.  Employees without a department
    share one row.  Unknown departments have neither name nor city.
    """
    arrived = F.struct(*ARRIVAL)
    state = F.struct("dept_id", "salary")
    # One aggregate finds both states of an employee; it ignores the rows whose order is NULL.
    people = _deliveries(first, later).groupBy("emp_id").agg(
        F.max_by(state, F.when(F.col("_delivery") == 0, arrived)).alias("before"),
        F.max_by(state, arrived).alias("after"),
    )
    sides = people.select(F.explode(F.array(
        F.struct(F.lit("before").alias("side"), F.col("before").alias("state")),
        F.struct(F.lit("after").alias("side"), F.col("after").alias("state")),
    )).alias("s")).filter(F.col("s.state").isNotNull()).select("s.side", "s.state.*")
    totals = []
    for side in ("before", "after"):
        here = F.col("side") == side
        totals += [
            F.count_if(here).alias(f"headcount_{side}"),
            F.coalesce(F.sum(F.when(here, F.col("salary"))), F.lit(0)).alias(f"salary_{side}"),
        ]
    report = relational.lookup_join(sides.groupBy("dept_id").agg(*totals), depts, ["dept_id"], how="left")
    return report.select(
        *DEPT_FIELDS, "headcount_before", "headcount_after",
        F.col("salary_before").cast("double").alias("salary_before"),
        F.col("salary_after").cast("double").alias("salary_after"),
        (F.col("salary_after") - F.col("salary_before")).cast("double").alias("salary_change"),
    )


# --------------------------------------------------------------------------
# Department lookups and reports over accepted lines
# --------------------------------------------------------------------------


def with_departments(emp: DataFrame, depts: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``dept_name`` and ``city`` by exact ``dept_id`` (broadcast after a size check)."""
    return relational.lookup_join(emp, depts, ["dept_id"], how=how)


def join_departments(emp: DataFrame, depts: DataFrame, on_missing: str = "drop") -> DataFrame:
    """Employee rows with ``dept_name`` and ``city``; what happens to unknown departments.

    ``on_missing``: ``"drop"`` leaves them out (send them to a quarantine with
    :func:`unmatched_department_lines`), ``"keep"`` keeps them with NULL name
    and city, ``"error"`` fails the job on the first one.  The check sits in a
    filter so that column pruning cannot remove it.
    """
    if on_missing == "drop":
        return with_departments(emp, depts, how="inner")
    marked = with_departments(emp, depts.withColumn("_matched", F.lit(True)), how="left")
    if on_missing == "error":
        marked = marked.filter(
            F.when(
                F.col("_matched").isNull(),
                F.raise_error(F.concat(F.lit("unknown department: "), F.coalesce("dept_id", F.lit("NULL")))),
            ).otherwise(F.lit(True))
        )
    elif on_missing != "keep":
        raise ValueError(f"on_missing must be drop, keep or error, not {on_missing!r}")
    return marked.drop("_matched")


def employees_with_departments(accepted: DataFrame, depts: DataFrame) -> DataFrame:
    return with_departments(accepted, depts).select(
        "file_path", "line_no", "emp_id", "name", "dept_id", "salary", "dept_name", "city"
    )


def unmatched_department_lines(accepted: DataFrame, depts: DataFrame) -> DataFrame:
    """Accepted lines whose ``dept_id`` is NULL or names no department."""
    known = depts.select("dept_id")
    return relational.lookup_join(accepted, known, ["dept_id"], how="left_anti").select(
        "file_path", "line_no", "value", F.lit("unknown_department").alias("reason")
    )


def dept_total_salary(accepted: DataFrame, depts: DataFrame) -> DataFrame:
    """Exact salary total per department (commission excluded), as double."""
    return (
        with_departments(accepted, depts)
        .groupBy(*DEPT_FIELDS)
        .agg(F.sum("salary").cast("double").alias("total_salary"))
    )


def dept_headcount_avg_salary(accepted: DataFrame, depts: DataFrame) -> DataFrame:
    return (
        with_departments(accepted, depts)
        .groupBy(*DEPT_FIELDS)
        .agg(F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("_s"))
        .select(*DEPT_FIELDS, "headcount",
                (F.col("_s").cast("double") / F.col("headcount")).alias("avg_salary"))
    )


def dept_earliest_hire(accepted: DataFrame, depts: DataFrame) -> DataFrame:
    return (
        with_departments(accepted.filter(F.col("hire_date").isNotNull()), depts)
        .groupBy(*DEPT_FIELDS)
        .agg(F.min("hire_date").alias("earliest_hire"))
    )


def city_total_salary(accepted: DataFrame, depts: DataFrame) -> DataFrame:
    return (
        with_departments(accepted, depts)
        .groupBy("city")
        .agg(F.sum("salary").cast("double").alias("total_salary"))
    )


def paid_more_than_manager(accepted: DataFrame) -> DataFrame:
    """Employees paid strictly more than their direct manager (every matching pair).

    An employee whose name field is empty has an empty name, as written.  A join
    on ``manager_id = emp_id``.  A manager with very many reports is a
    hot key on the employee side only; :func:`relational.skew_split_join`
    joins those rows against a broadcast of just the hot managers' lines.
    """
    e = accepted.select(
        F.col("manager_id").alias("e_manager_id"), F.coalesce("name", F.lit("")).alias("e_name"),
        F.col("salary").alias("e_salary"),
    )
    m = accepted.filter(F.col("emp_id").isNotNull()).select(
        F.col("emp_id").alias("m_emp_id"), F.col("salary").alias("m_salary")
    )
    joined = relational.skew_split_join(
        e, m, "e_manager_id", "m_emp_id", "inner", condition=F.col("e_salary") > F.col("m_salary")
    )
    return joined.select(F.col("e_name").alias("name"), F.col("e_salary").cast("double").alias("salary"))


def employee_line_defects(emp_lines: DataFrame, depts: DataFrame) -> DataFrame:
    """Count of employee lines per first defect, every line counting."""
    split = _employee_split(emp_lines).withColumn(
        "hire_date", dates.hire_date(F.col("hire_date_raw"))
    )
    accepted_ids = (
        split.filter((F.col("value") != "") & _rejection(F.col("n_fields"), F.col("salary_text")).isNull())
        .filter(F.col("emp_id").isNotNull())
        .select(F.col("emp_id").alias("_mid"), F.lit(True).alias("_known_mgr"))
        .distinct()
    )
    known_depts = depts.select(F.col("dept_id").alias("_did"), F.lit(True).alias("_known_dept"))
    n_depts = known_depts.count()
    dept_side = F.broadcast(known_depts) if n_depts <= relational.MAX_BROADCAST_ROWS else known_depts
    joined = relational.skew_split_join(
        split.join(dept_side, F.col("dept_id") == F.col("_did"), "left"),
        accepted_ids, "manager_id", "_mid", "left", right_unique=True,
    )
    reason = (
        F.when(F.col("value") == "", F.lit("blank"))
        .when(F.col("n_fields") < 8, F.lit("short"))
        .when(~fx.is_amount(F.col("salary_text")), F.lit("bad_salary"))
        .when(F.col("emp_id").isNull(), F.lit("no_emp_id"))
        .when(F.col("_known_dept").isNull(), F.lit("unknown_department"))
        .when(F.col("hire_date").isNull(), F.lit("bad_hire_date"))
        .when(F.col("manager_id").isNotNull() & F.col("_known_mgr").isNull(), F.lit("unknown_manager"))
        .otherwise(F.lit("ok"))
    )
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_employee_ids(accepted: DataFrame) -> DataFrame:
    return (
        accepted.filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("value").alias("n_versions"),
            (F.countDistinct("salary") > 1).alias("salaries_differ"),
        )
        .filter(F.col("n_lines") >= 2)
    )


# --------------------------------------------------------------------------
# Reports over current employees
# --------------------------------------------------------------------------


def dept_total_compensation(current: DataFrame, depts: DataFrame) -> DataFrame:
    matched = relational.lookup_join(current, depts.select("dept_id"), ["dept_id"], how="left_semi")
    return (
        matched.groupBy("dept_id")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            F.sum("salary").alias("_s"),
            F.sum(F.coalesce("commission", F.lit(0).cast("decimal(18,2)"))).alias("_c"),
        )
        .select(
            "dept_id", "headcount",
            F.col("_s").cast("double").alias("total_salary"),
            F.col("_c").cast("double").alias("total_commission"),
            (F.col("_s") + F.col("_c")).cast("double").alias("total_pay"),
        )
    )


def top_earners_by_dept(current: DataFrame, depts: DataFrame, k: int = 3) -> DataFrame:
    matched = relational.lookup_join(current, depts.select("dept_id"), ["dept_id"], how="left_semi")
    ranked = relational.rank_within(matched, ["dept_id"], [F.desc("salary")], k)
    return ranked.select("dept_id", "emp_id", "name", "salary", "rank")


def salary_rank_in_dept(current: DataFrame) -> DataFrame:
    """Dense salary rank within each department.

    Ranks come from the distinct (department, salary) pairs, split into value
    ranges per department (:func:`relational.dense_rank_desc`), so a
    department holding a third of all employees is ranked by many tasks.
    """
    emp = current.filter(F.col("dept_id").isNotNull())
    return relational.dense_rank_desc(emp, ["dept_id"], "salary", "salary_rank").select(
        "emp_id", "dept_id", "salary", "salary_rank"
    )


def employees_unknown_department(current: DataFrame, depts: DataFrame) -> DataFrame:
    return relational.lookup_join(current, depts.select("dept_id"), ["dept_id"], how="left_anti").select(
        "emp_id", "name", "dept_id"
    )


def departments_without_employees(current: DataFrame, depts: DataFrame) -> DataFrame:
    used = current.filter(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    return depts.join(used, ["dept_id"], "left_anti").select(*DEPT_FIELDS)


def direct_report_counts(current: DataFrame) -> DataFrame:
    reports = current.filter(
        F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("emp_id"))
    )
    per_manager = reports.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("salary").cast("double").alias("reports_salary"),
    )
    ids = current.select(F.col("emp_id").alias("manager_id"), F.lit(True).alias("_known"))
    return per_manager.join(ids, ["manager_id"], "left").select(
        "manager_id", "n_reports", "reports_salary",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def hires_by_year_and_dept(current: DataFrame) -> DataFrame:
    return (
        current.filter(F.col("hire_date").isNotNull())
        .groupBy(F.year("hire_date").alias("hire_year"), "dept_id")
        .agg(F.count(F.lit(1)).alias("n_hires"))
    )


def job_salary_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("job").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        (F.sum("salary").cast("double") / F.count(F.lit(1))).alias("avg_salary"),
    )


def median_salary_by_dept(current: DataFrame) -> DataFrame:
    emp = current.filter(F.col("dept_id").isNotNull())
    return relational.exact_median(emp, ["dept_id"], "salary", "n", "median_salary")
