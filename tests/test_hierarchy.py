"""Reporting chains, including a cycle and a manager outside the table."""

from storelens.plans.hierarchy import manager_team_sizes, reporting_levels

EMPLOYEE = "employeeid bigint, reportsto bigint"
# 1 is the top; 2 and 3 report to 1; 4 to 3; 5 and 6 report to each other; 7 leads into that cycle;
# 8 reports to an id that is not an employee.
STAFF = [(1, None), (2, 1), (3, 1), (4, 3), (5, 6), (6, 5), (7, 5), (8, 99)]


def test_levels(spark):
    df = spark.createDataFrame(STAFF, EMPLOYEE)
    got = {r.employeeid: (r.levels, r.top_id) for r in reporting_levels(df).collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (1, 1), 4: (2, 1), 5: (None, None), 6: (None, None),
                   7: (None, None), 8: (0, 8)}


def test_team_sizes(spark):
    df = spark.createDataFrame(STAFF, EMPLOYEE)
    got = {r.employeeid: (r.direct_reports, r.total_reports) for r in manager_team_sizes(df).collect()}
    assert got == {1: (2, 3), 2: (0, 0), 3: (1, 1), 4: (0, 0), 5: (2, 2), 6: (1, 2), 7: (0, 0), 8: (0, 0)}


def test_team_sizes_of_long_chains_and_cycles(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 41)]
    cycle = [(100 + i, 100 + (i + 1) % 30) for i in range(30)]
    # 200 and 201 lead into the cycle one behind the other; 300 reports to itself and has one report.
    staff = chain + cycle + [(200, 107), (201, 200), (300, 300), (301, 300)]
    got = {r.employeeid: (r.direct_reports, r.total_reports)
           for r in manager_team_sizes(spark.createDataFrame(staff, EMPLOYEE)).collect()}
    expected = {i: (int(i < 40), 40 - i) for i, _ in chain}
    expected |= {100 + i: (2 if i == 7 else 1, 31) for i in range(30)}
    assert got == expected | {200: (1, 1), 201: (0, 0), 300: (1, 1), 301: (0, 0)}


def test_team_sizes_of_one_employee_and_none(spark):
    assert [tuple(r) for r in manager_team_sizes(spark.createDataFrame([(1, 1)], EMPLOYEE)).collect()] == [(1, 0, 0)]
    assert manager_team_sizes(spark.createDataFrame([], EMPLOYEE)).isEmpty()
