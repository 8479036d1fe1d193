"""Merged guest records, expired points and retention, on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tablewise.operators import people
from tablewise.plans import people as jobs
from tablewise.sources.schemas import GUESTS, POS_ORDERS
from tablewise.sources.store import latest_snapshot, write_and_read
from tablewise.sources.tables import Venue
from tests.conftest import assert_matches_sql


def keep(df, name):
    return write_and_read(df, f"test-people/{name}")


def guests_of(spark, rows):
    """Guests with the given fields; all others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in GUESTS.fields) for r in rows], GUESTS)


def test_long_chains_and_stars_are_one_person(spark):
    order = list(range(1, 200))
    random.Random(4).shuffle(order)  # neighbours in the chain have ids far apart
    links = list(zip(order, order[1:])) + [(1000, 1000 + i) for i in range(1, 50)] + [(5000, 5001), (5001, 5000), (7000, 7000)]
    got = {r.id: r.root for r in people.smallest_reachable(spark.createDataFrame(links, "a long, b long"), keep).collect()}
    assert got == {i: 1 for i in order} | {1000 + i: 1000 for i in range(50)} | {5000: 5000, 5001: 5000}


def test_guests_share_phones_and_emails(spark):
    rows = [
        {"id": 1, "phone": "+1 (555) 01", "email": " A@x.example\t"}, {"id": 2, "phone": "none", "email": "a@X.example"}, {"id": 3, "phone": "155501"},
        {"id": 4, "phone": "no digits", "email": ""}, {"id": 5, "phone": "", "email": "  "}, {"id": 6},
        {"id": 9, "phone": "77", "full_name": "kept", "points_balance": 5, "lifetime_points": 600, "total_visits": 1, "total_spent": Decimal(10)},
        {"id": 8, "phone": "7-7", "lifetime_points": 400, "total_visits": 2, "total_spent": Decimal(5), "is_vip": True},
    ]
    guests = guests_of(spark, rows)
    moved = people.duplicate_guests(guests, keep)
    assert {(r.id, r.guest_id) for r in moved.collect()} == {(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)}
    merged = {r.id: r for r in people.merged_guests(guests, moved).collect()}
    one = merged[8]
    assert set(merged) == {1, 4, 5, 6, 8}
    assert (one.full_name, one.points_balance, one.lifetime_points, one.tier, one.total_visits, float(one.average_order_value), one.is_vip) == ("kept", 5, 1000, "silver", 3, 5, True)
    orders = spark.createDataFrame([tuple({"id": i, "customer_id": c}.get(f.name) for f in POS_ORDERS.fields) for i, c in enumerate([3, 9, None, 77])], POS_ORDERS)
    assert [r.customer_id for r in people.moved_orders(orders, moved).orderBy("id").collect()] == [1, 8, None, 77]


@pytest.mark.parametrize("name", ["merge_duplicate_guests", "guest_stats_refresh", "loyalty_expiry", "guest_retention"])
def test_jobs_match_sql(spark, root, duck, name):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_merge_writes_all_tables(spark, root):
    v = Venue(spark, root)
    result = jobs.merge_duplicate_guests(spark, root)
    written = {n: spark.read.parquet(latest_snapshot(spark, f"{v.scope}/{n}")) for n in ("merged_guest_ids", "guests", "pos_orders")}
    assert result.agg({"merged_count": "sum"}).first()[0] == v.guests.count() == written["guests"].count() + written["merged_guest_ids"].count()
    gone = written["merged_guest_ids"].select("id")
    assert written["pos_orders"].join(gone.withColumnRenamed("id", "customer_id"), "customer_id").isEmpty()
    assert written["pos_orders"].count() == v.orders.count() and written["guests"].schema == GUESTS


def test_second_refresh_changes_nothing(spark, root):
    v = Venue(spark, root)
    jobs.guest_stats_refresh(spark, root)
    refreshed = spark.read.parquet(latest_snapshot(spark, f"{v.scope}/guests"))
    assert people.guest_stats(refreshed, v.orders_where("payment_status = 'paid'")).where("changed").isEmpty()


def _expired_one_by_one(opening, enrolled, moves, cutoff):
    """Use up points lot by lot, in the order of the requests."""
    lots = [[max(opening, 0), enrolled is None or enrolled < cutoff]]
    owed = max(-opening, 0)
    for at, kind, points in moves:
        if kind == "earn":
            lots.append([points, at < cutoff])
        else:
            owed += points
        for lot in lots:
            used = min(lot[0], owed)
            lot[0], owed = lot[0] - used, owed - used
    return sum(points for points, old in lots if old)


def test_expiry_equals_using_up_lots(spark):
    draw, start = random.Random(8), dt.datetime(2023, 6, 1)
    rows, ledger, want = [], [], {}
    for guest in range(80):
        opening = draw.choice([None, 0, 50, -30, 400])
        enrolled = draw.choice([None, dt.datetime(2022, 1, 1), dt.datetime(2024, 5, 1)])
        rows.append({"id": guest, "program_id": 1, "points_balance": opening, "enrolled_at": enrolled})
        balance, moves = opening or 0, []
        for n in range(draw.randrange(0, 12)):
            at, points = start + dt.timedelta(days=45 * n), draw.randrange(1, 100)
            kind = "redeem" if points <= balance and draw.random() < 0.5 else "earn"
            balance += points if kind == "earn" else -points
            moves.append((at, kind, points))
            ledger.append((guest, at, kind, points, True))
        ledger.append((guest, start, "redeem", 10**6, False))
        want[guest] = (balance, _expired_one_by_one(opening or 0, enrolled, moves, dt.datetime(2024, 1, 2)))
    decided = spark.createDataFrame(ledger, "guest_id long, ts timestamp_ntz, kind string, points long, accepted boolean")
    got = people.expired_points(guests_of(spark, rows), decided, "2025-01-01").collect()
    assert {r.guest_id: (r.balance_before, r.expired_points) for r in got} == want and any(w[1] for w in want.values())
    assert all(r.balance_after == r.balance_before - r.expired_points for r in got)
