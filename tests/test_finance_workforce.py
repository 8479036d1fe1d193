import pytest

from tablewise.operators import workforce as workforce_ops
from tablewise.plans import finance, workforce
from tablewise.sources.tables import Venue
from tests.conftest import assert_matches_sql

CASES = [
    (finance, "expense_list", finance.EXPENSE_LIST_SQL, True),
    (finance, "expense_ingest", finance.EXPENSE_INGEST_SQL, False),
    (finance, "finance_summary", finance.FINANCE_SUMMARY_SQL, False),
    (finance, "tender_totals", finance.TENDER_TOTALS_SQL, False),
    (finance, "expenses_by_category", finance.EXPENSES_BY_CATEGORY_SQL, False),
    (finance, "sales_statement", finance.SALES_STATEMENT_SQL, False),
    (finance, "expense_statement", finance.EXPENSE_STATEMENT_SQL, False),
    (finance, "profit_statement", finance.PROFIT_STATEMENT_SQL, False),
    (workforce, "review_list", workforce.REVIEW_LIST_SQL, True),
    (workforce, "review_stats", workforce.REVIEW_STATS_SQL, False),
    (workforce, "staff_directory", workforce.STAFF_DIRECTORY_SQL, True),
    (workforce, "user_directory", workforce.USER_DIRECTORY_SQL, True),
    (workforce, "staff_search", workforce.STAFF_SEARCH_SQL, False),
    (workforce, "staff_sales_performance", workforce.STAFF_SALES_PERFORMANCE_SQL, True),
    (workforce, "pair_shifts", workforce.PAIR_SHIFTS_SQL, False),
    (workforce, "clocked_in_staff", workforce.CLOCKED_IN_STAFF_SQL, True),
    (workforce, "staff_sales_snapshot", workforce.STAFF_SALES_SNAPSHOT_SQL, False),
    (workforce, "review_summary", workforce.REVIEW_SUMMARY_SQL, False),
    (finance, "profit_and_loss", finance.PROFIT_AND_LOSS_SQL, False),
    (finance, "daily_sales_rollup", finance.DAILY_SALES_ROLLUP_SQL, False),
    (finance, "monthly_profit_and_loss", finance.MONTHLY_PROFIT_AND_LOSS_SQL, True),
    (finance, "recent_transactions", finance.RECENT_TRANSACTIONS_SQL, True),
]


@pytest.mark.parametrize("module,name,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, duck, module, name, sql, ordered):
    df = getattr(module, name)(spark, root)
    assert_matches_sql(df, duck, sql, ordered=ordered)


RUNS = [
    (finance, "profit_and_loss"), (finance, "monthly_profit_and_loss"), (finance, "daily_sales_rollup"),
    (finance, "daily_sales_refresh"), (finance, "daily_sales_history"), (finance, "recent_transactions"),
    (workforce, "pair_shifts"), (workforce, "clocked_in_staff"), (workforce, "schedule_admit"),
    (workforce, "schedule_list"), (workforce, "staff_cards"), (workforce, "review_summary"),
    (workforce, "review_ingest"), (workforce, "staff_sales_snapshot"),
    (workforce, "staff_purge"), (workforce, "last_login"),
]


@pytest.mark.parametrize("module,name", RUNS, ids=[r[1] for r in RUNS])
def test_runs(spark, root, module, name):
    df = getattr(module, name)(spark, root)
    assert df.count() >= 0


def test_staff_ingest_unique_username_and_email(spark, root):
    from pyspark.sql import functions as F

    from tablewise.sources.tables import Venue

    requests = Venue(spark, root).staff_users.select(
        F.col("id").alias("request_id"), F.expr("substring(username, 1, length(username) - 1)").alias("username"),
        "email", "full_name", "role_id",
    )
    rows = sorted(requests.collect(), key=lambda r: r.request_id)
    got = {r.request_id: r for r in workforce.staff_ingest(spark, root, requests).collect()}
    names, emails = set(), set()
    for r in rows:
        g = got[r.request_id]
        if any(x is None or not x.strip() for x in (r.username, r.email, r.full_name)):
            assert g.reject_reason == "missing"
        elif r.username in names or r.email in emails:
            assert g.reject_reason == "taken"
        else:
            names.add(r.username)
            emails.add(r.email)
            assert g.admitted and g.role_id == (r.role_id if r.role_id is not None else 4)


def test_shifts_of_a_range_need_few_other_punches(spark, root):
    v = Venue(spark, root)
    punches = v.requests_of("clock_in", "clock_out")
    for start, end in (("2024-01-01", "2024-03-31"), ("2023-07-04", "2023-07-04"), ("2022-01-01", "2022-02-01")):
        within = f"clock_in >= '{start}' and clock_in < date_add('{end}', 1)"
        near = workforce_ops.punches_around(v.raw("service_requests").where("kind in ('clock_in', 'clock_out')"), start, end)
        got, want = (sorted(map(tuple, workforce_ops.pair_shifts(p)[0].where(within).collect())) for p in (near, punches))
        assert got == want
