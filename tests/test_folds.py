"""Order-dependent rules checked against plain sequential Python on the whole sf0.01 log."""

from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewise.functions.domain import tier_of_value
from tablewise.operators import catalog, customers, floor, orders, workforce
from tablewise.sources.tables import Venue


@pytest.fixture(scope="module")
def venue(spark, root):
    return Venue(spark, root)


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


def _nn(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else x


def test_stock_ledger_matches_sequential(venue):
    got = {r.seq: r for r in catalog.stock_ledger(venue.inventory, venue.requests_of("stock_add", "stock_subtract")).collect()}
    inv = {r.id: r.quantity for r in venue.inventory.collect()}
    reqs = sorted(venue.requests_of("stock_add", "stock_subtract").collect(), key=lambda r: (r.ts, r.seq))
    bal = dict(inv)
    for r in reqs:
        g = got[r.seq]
        if r.subject_id not in inv:
            assert (g.accepted, g.reject_reason, g.balance_after) == (False, "unknown_item", None)
            continue
        q = r.quantity
        if q is None or q <= 0:
            want = (False, "invalid")
        elif r.kind == "stock_subtract" and q > bal[r.subject_id]:
            want = (False, "insufficient")
        else:
            bal[r.subject_id] += q if r.kind == "stock_add" else -q
            want = (True, None)
        assert (g.accepted, g.reject_reason) == want
        assert g.balance_after == bal[r.subject_id]
        assert g.balance_after >= 0
    assert len(got) == len(reqs)


def test_loyalty_ledger_matches_sequential(venue):
    got = {r.seq: r for r in customers.loyalty_ledger(venue.guests, venue.requests_of("earn", "redeem")).collect()}
    acct = {r.id: [r.points_balance or 0, r.lifetime_points or 0, r.tier] for r in venue.guests.collect() if r.program_id is not None}
    for r in sorted(venue.requests_of("earn", "redeem").collect(), key=lambda r: (r.ts, r.seq)):
        g = got[r.seq]
        if r.subject_id not in acct:
            assert (g.accepted, g.reject_reason) == (False, "no_account")
            continue
        s = acct[r.subject_id]
        if r.points is None or r.points <= 0:
            want = (False, "invalid")
        elif r.kind == "redeem" and r.points > s[0]:
            want = (False, "insufficient")
        elif r.kind == "redeem":
            s[0] -= r.points
            want = (True, None)
        else:
            s[0] += r.points
            s[1] += r.points
            s[2] = tier_of_value(s[1])
            want = (True, None)
        assert (g.accepted, g.reject_reason, g.balance_after, g.lifetime_after, g.tier_after) == (*want, *s)


def test_pair_shifts_matches_sequential(venue):
    shifts, rejected = workforce.pair_shifts(venue.requests_of("clock_in", "clock_out"))
    got = {r.clock_in_seq: r for r in shifts.collect()}
    refused = {r.seq for r in rejected.collect()}
    open_shift = {}
    want, want_refused = {}, set()
    for r in sorted(venue.requests_of("clock_in", "clock_out").collect(), key=lambda r: (r.ts, r.seq)):
        u = r.subject_id
        if r.kind == "clock_in":
            if u in open_shift:
                want_refused.add(r.seq)
            else:
                open_shift[u] = r
        elif u in open_shift:
            start = open_shift.pop(u)
            want[start.seq] = (start.ts, r.ts)
        else:
            want_refused.add(r.seq)
    for start in open_shift.values():
        want[start.seq] = (start.ts, None)
    assert refused == want_refused
    assert {k: (g.clock_in, g.clock_out) for k, g in got.items()} == want
    for g in got.values():
        if g.clock_out is not None:
            hours = Decimal((g.clock_out - g.clock_in).total_seconds()) / 3600
            assert abs(g.total_hours - hours) <= Decimal("0.005")


def test_consolidate_carts_matches_sequential(venue):
    events = venue.requests_of("cart_add", "cart_delta", "cart_note", "cart_remove")
    got = {(r.cart_id, r.menu_item_id): (r.quantity, r.note) for r in orders.consolidate_carts(events).collect()}
    lines = {}
    for r in sorted(events.collect(), key=lambda r: (r.ts, r.seq)):
        k = (r.subject_id, r.ref_id)
        if r.subject_id is None or r.ref_id is None:
            continue
        if r.kind == "cart_add":
            lines[k] = (lines[k][0] + 1, lines[k][1]) if k in lines else (1, None)
        elif r.kind == "cart_delta" and k in lines and r.delta is not None:
            lines[k] = (lines[k][0] + r.delta, lines[k][1])
        elif r.kind == "cart_note" and k in lines:
            lines[k] = (lines[k][0], r.note)
        elif r.kind == "cart_remove":
            lines.pop(k, None)
        if k in lines and lines[k][0] < 1:
            lines.pop(k)
    assert got == lines


def test_schedule_admit_matches_sequential(venue):
    got = {r.seq: (r.admitted, r.reject_reason) for r in workforce.schedule_admit(venue.requests_of("schedule"), venue.staff_users).collect()}
    staff = {r.id for r in venue.staff_users.collect()}
    admitted = defaultdict(list)
    for r in sorted(venue.requests_of("schedule").collect(), key=lambda r: (r.ts, r.seq)):
        if r.subject_id not in staff or r.day_of_week is None or not 0 <= r.day_of_week <= 6 or r.start_secs is None or r.end_secs is None:
            assert got[r.seq] == (False, "invalid")
            continue
        slots = admitted[(r.subject_id, r.day_of_week)]
        if any(s < r.end_secs and e > r.start_secs for s, e in slots):
            assert got[r.seq] == (False, "overlap")
        else:
            slots.append((r.start_secs, r.end_secs))
            assert got[r.seq] == (True, None)


def test_reservation_admit_matches_sequential(venue):
    got = {r.seq: (r.admitted, r.reject_reason, r.status) for r in floor.reservation_admit(venue.requests_of("reserve")).collect()}
    taken = set()
    for r in sorted(venue.requests_of("reserve").collect(), key=lambda r: (r.ts, r.seq)):
        if r.slot_date is None or r.start_secs is None:
            assert got[r.seq] == (False, "invalid", None)
        elif r.status == "cancelled":
            assert got[r.seq] == (True, None, "cancelled")
        elif r.ref_id is not None and (r.ref_id, r.slot_date, r.start_secs) in taken:
            assert got[r.seq] == (False, "conflict", None)
        else:
            if r.ref_id is not None:
                taken.add((r.ref_id, r.slot_date, r.start_secs))
            assert got[r.seq] == (True, None, "confirmed")


def test_unique_admission_rounds_match_sequential(spark, venue):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    req = venue.guests.select(F.col("id").alias("request_id"), "full_name", "phone", "email")
    got = {r.request_id: (r.admitted, r.reject_reason) for r in customers.customer_ingest(req, lambda df: df.checkpoint()).collect()}
    phones, emails = set(), set()
    for r in sorted(req.collect(), key=lambda r: r.request_id):
        if r.full_name is None or not r.full_name.strip() or r.phone is None or not r.phone.strip():
            assert got[r.request_id] == (False, "missing")
        elif r.phone in phones or (r.email and r.email in emails):
            assert got[r.request_id] == (False, "taken")
        else:
            phones.add(r.phone)
            if r.email:
                emails.add(r.email)
            assert got[r.request_id] == (True, None)


def test_table_occupancy_matches_sequential(venue):
    got = {r.table_id: (r.status, r.current_order_id, r.occupied_since) for r in floor.table_occupancy(
        venue.dining_tables, venue.orders, venue.requests_of("table_status")).collect()}
    state = {t.id: [t.status, t.current_order_id, t.occupied_since] for t in venue.dining_tables.collect()}
    events = []
    for o in venue.orders.collect():
        if o.table_id in state and o.order_type == "dine-in":
            events.append((o.created_at, 1, o.id, "placed", o))
            if o.status in ("paid", "cancelled") and o.updated_at is not None:
                events.append((o.updated_at, 2, o.id, "closed", o))
    for r in venue.requests_of("table_status").collect():
        if r.subject_id in state:
            events.append((r.ts, 3, r.seq, "status", r))
    for at, _, _, kind, r in sorted(events, key=lambda e: e[:3]):
        t = r.table_id if kind != "status" else r.subject_id
        s = state[t]
        if kind == "placed":
            s[:] = ["occupied", r.id, at]
        elif kind == "closed":
            if s[1] == r.id:
                s[:] = ["available", None, None]
        elif r.status == "occupied":
            s[0], s[2] = "occupied", at
        elif r.status == "available":
            s[:] = ["available", None, None]
        elif r.status in ("reserved", "cleaning", "maintenance"):
            s[0] = r.status
    assert got == {k: tuple(v) for k, v in state.items()}
