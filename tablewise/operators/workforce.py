"""Workforce: time clock, schedules, reviews, directory and sales by staff member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewise.functions.domain import ROLE_NAMES, day_range, is_blank, role_name, weekday_name
from tablewise.functions.money import average, sum_money, zero
from tablewise.operators.folds import Fold, ordered_fold


def hours_between(start, end):
    """Elapsed hours to 2 places, rounded half away from zero, exact in decimal."""
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(3600000000).cast("decimal(20,0)"), 2).cast("decimal(10,2)")


def punch_outcomes(punches: DataFrame) -> DataFrame:
    """Judge every clock punch of a user in ``(ts, seq)`` order, and find each one's next clock-out.

    After any punch the user's state is fixed by that punch's kind: a clock-in,
    accepted or refused, leaves a shift open, and a clock-out leaves none open.
    So a punch is accepted exactly when its kind differs from the previous
    punch's kind (a user starts with no open shift), and an accepted clock-in
    is closed by the first clock-out after it.  Both are neighbour lookups, not
    a sequential fold.

    Each user's punches are split by day: the windows run per user and day,
    and the first and last punch of a day are completed from a one-row-per-
    user-and-day edge table (the previous day's last kind, the next day's
    first clock-out), so a user with a huge history is spread over many tasks.
    """
    base = punches.select(
        F.col("subject_id").alias("user_id"), "seq", "ts", "kind", F.to_date("ts").alias("_day")
    )
    out_at = F.when(F.col("kind") == "clock_out", F.struct("ts", "seq"))
    edges = base.groupBy("user_id", "_day").agg(
        F.max_by("kind", F.struct("ts", "seq")).alias("_last_kind"),
        F.min(out_at).alias("_first_out"),
    )
    by_day = Window.partitionBy("user_id").orderBy("_day")
    later_days = Window.partitionBy("user_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(
        "user_id",
        "_day",
        F.lag("_last_kind").over(by_day).alias("_prev_day_kind"),
        F.last("_first_out", ignorenulls=True).over(later_days).alias("_next_day_out"),
    )
    in_day = Window.partitionBy("user_id", "_day").orderBy("ts", "seq")
    later_in_day = (
        Window.partitionBy("user_id", "_day")
        .orderBy(F.desc("ts"), F.desc("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.coalesce(F.lag("kind").over(in_day), F.col("_prev_day_kind"), F.lit("clock_out"))
    next_out = F.coalesce(F.last(out_at, ignorenulls=True).over(later_in_day), F.col("_next_day_out"))
    return (
        base.join(carry, ["user_id", "_day"])
        .select("user_id", "seq", "ts", "kind", (F.col("kind") != prev).alias("accepted"), next_out.alias("_next_out"))
    )


def punches_around(punches: DataFrame, start: str, end: str) -> DataFrame:
    """The punches of a range of days, and the two more per user that decide how they pair.

    These are the last punch before the range, which tells whether a shift was open, and the
    first clock-out after it.  Both are grouped extremes, so the rest of the history is
    reduced to a row per user before any shuffle.  Repeats are dropped within the range.
    """
    base = punches.select("subject_id", "seq", "ts", "kind")
    within = day_range(F.col("ts"), start, end)
    before = F.col("ts") < F.lit(start).cast("timestamp_ntz")
    punch = F.struct("ts", "seq", "kind")
    edges = base.where(~within).groupBy("subject_id").agg(
        F.max(F.when(before, punch)).alias("last"), F.min(F.when(~before & (F.col("kind") == "clock_out"), punch)).alias("next")
    )
    kept = edges.select("subject_id", F.explode(F.array("last", "next")).alias("p")).where("p is not null")
    return base.where(within).dropDuplicates(["seq"]).unionByName(kept.select("subject_id", "p.seq", "p.ts", "p.kind"))


def pair_shifts(punches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shifts from clock punches, and the refused punches with their reason."""
    outcomes = punch_outcomes(punches)
    closing = F.col("_next_out").isNotNull()
    close_at = F.col("_next_out.ts")
    shifts = outcomes.where(F.col("accepted") & (F.col("kind") == "clock_in")).select(
        "user_id",
        F.col("seq").alias("clock_in_seq"),
        F.col("ts").alias("clock_in"),
        F.when(closing, close_at).alias("clock_out"),
        F.when(closing, hours_between(F.col("ts"), close_at)).alias("total_hours"),
        F.when(closing, F.lit("completed")).otherwise(F.lit("active")).alias("status"),
    )
    rejected = outcomes.where(~F.col("accepted")).select(
        "seq",
        "user_id",
        "kind",
        "ts",
        F.when(F.col("kind") == "clock_in", F.lit("shift_open"))
        .otherwise(F.lit("no_open_shift"))
        .alias("reject_reason"),
    )
    return shifts, rejected


def labor_by_day(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Labor cost of completed shifts by clock-in date: hours x hourly rate (null rate as 0).

    Costs keep four decimals, so that sums over many days are rounded to cents only once.
    """
    rates = staff.select(F.col("id").alias("user_id"), "hourly_rate")
    return (
        shifts.where(F.col("status") == "completed")
        .join(rates, "user_id", "left")
        .groupBy(F.to_date("clock_in").alias("day"))
        .agg(
            F.sum(F.col("total_hours") * F.coalesce(F.col("hourly_rate"), F.lit(0)))
            .cast("decimal(22,4)")
            .alias("labor_cost")
        )
    )


def clocked_in_staff(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Users with an open shift, with names, newest clock-in first."""
    names = staff.select(F.col("id").alias("user_id"), "full_name")
    return (
        shifts.where(F.col("status") == "active")
        .join(names, "user_id")
        .select("user_id", "full_name", "clock_in")
        .orderBy(F.desc("clock_in"), "user_id")
    )


SLOT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("admitted", BooleanType()),
        StructField("reject_reason", StringType()),
    ]
)


class SlotAdmission(Fold):
    """Admit a person's slots of one weekday unless they overlap an admitted slot.

    Touching ends do not overlap; refused slots block nobody.
    """

    def begin(self, row):
        return []

    def step(self, admitted, row):
        start, end = int(row.start_secs), int(row.end_secs)
        for s, e in admitted:
            if s < end and e > start:
                return [(int(row.seq), False, "overlap")]
        admitted.append((start, end))
        return [(int(row.seq), True, None)]


def schedule_admit(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Admit weekly slots in ``(ts, seq)`` order per person and weekday."""
    known = staff.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    base = requests.select(
        "seq",
        "ts",
        F.col("subject_id").alias("user_id"),
        "day_of_week",
        "start_secs",
        "end_secs",
        (F.coalesce(F.col("status"), F.lit("")) == "break").alias("is_break"),
    ).join(known, "user_id", "left")
    invalid = (
        F.col("_known").isNull()
        | F.col("day_of_week").isNull()
        | ~F.col("day_of_week").between(0, 6)
        | F.col("start_secs").isNull()
        | F.col("end_secs").isNull()
    )
    valid = base.where(~invalid)
    decided = ordered_fold(
        valid.select("user_id", "day_of_week", "ts", "seq", "start_secs", "end_secs"),
        ["user_id", "day_of_week"],
        ["ts", "seq"],
        SlotAdmission(),
        SLOT_SCHEMA,
    )
    cols = ["seq", "user_id", "day_of_week", "start_secs", "end_secs", "is_break"]
    ok = valid.select(*cols).join(decided, "seq")
    bad = base.where(invalid).select(
        *cols, F.lit(False).alias("admitted"), F.lit("invalid").alias("reject_reason")
    )
    return ok.unionByName(bad)


def schedule_list(slots: DataFrame, staff: DataFrame) -> DataFrame:
    """Admitted slots with staff name and weekday name, by name, day and start."""
    names = staff.select(F.col("id").alias("user_id"), "full_name")
    return (
        slots.where("admitted")
        .join(names, "user_id")
        .select(
            "seq",
            "full_name",
            "day_of_week",
            weekday_name(F.col("day_of_week")).alias("day_name"),
            "start_secs",
            "end_secs",
            "is_break",
        )
        .orderBy(F.asc_nulls_last("full_name"), "day_of_week", "start_secs", "seq")
    )


def _rating_stats(reviews: DataFrame) -> DataFrame:
    """Review count, rating sum and count, and last review date per user."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.sum("rating").alias("_rsum"),
        F.count("rating").alias("_rcount"),
        F.max("review_date").alias("last_review_date"),
    )


def _mean_rating(places: int, precision: str):
    """Mean of the ratings rounded half away from zero, 0 when there are none."""
    quotient = F.col("_rsum").cast("decimal(18,0)") / F.col("_rcount").cast("decimal(18,0)")
    return F.coalesce(
        F.when(F.col("_rcount") > 0, F.round(quotient, places)), F.lit(0)
    ).cast(precision)


def review_stats(reviews: DataFrame, staff: DataFrame) -> DataFrame:
    """Average rating (0 if none) and review count for every staff user."""
    stats = _rating_stats(reviews)
    return (
        staff.select(F.col("id").alias("user_id"))
        .join(stats, "user_id", "left")
        .select(
            "user_id",
            _mean_rating(2, "decimal(10,2)").alias("average_rating"),
            F.coalesce(F.col("total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
        )
    )


def review_list(reviews: DataFrame, staff: DataFrame) -> DataFrame:
    """Reviews with subject and reviewer names, newest first."""
    subject = staff.select(F.col("id").alias("user_id"), F.col("full_name").alias("subject_name"))
    reviewer = staff.select(
        F.col("id").alias("reviewer_id"), F.col("full_name").alias("reviewer_name")
    )
    return (
        reviews.join(subject, "user_id")
        .join(reviewer, "reviewer_id", "left")
        .select("id", "review_date", "rating", "subject_name", "reviewer_name", "feedback")
        .orderBy(F.desc("review_date"), F.desc("id"))
    )


def _valid_json():
    """True when ``metrics`` is a complete JSON object (cut-off documents are not)."""
    return F.from_json(F.col("metrics"), "map<string,string>").isNotNull()


def _metric(field: str):
    """A review metric as a number: JSON numbers and plain numeric text count, anything else 0."""
    raw = F.get_json_object(F.col("metrics"), f"$.{field}")
    plain = raw.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    return F.when(_valid_json() & plain, raw.cast("double")).otherwise(F.lit(0.0))


def review_summary(reviews: DataFrame, staff: DataFrame) -> DataFrame:
    """Review count, rating, last date and metric totals for cashiers, waiters and kitchen."""
    per_review = reviews.select(
        "user_id",
        "rating",
        "review_date",
        _metric("orders_processed").cast("bigint").alias("orders"),
        _metric("sales_amount").alias("sales"),
    )
    stats = per_review.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("_rsum"),
        F.count("rating").alias("_rcount"),
        F.max("review_date").alias("last_review_date"),
        F.sum("orders").alias("total_orders"),
        F.sum("sales").alias("total_sales"),
    )
    return (
        staff.where(F.col("role_id").isin(3, 4, 5))
        .select(F.col("id").alias("user_id"), "full_name")
        .join(stats, "user_id", "left")
        .select(
            "user_id",
            "full_name",
            F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
            _mean_rating(2, "decimal(10,2)").alias("average_rating"),
            "last_review_date",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
            F.round(F.coalesce(F.col("total_sales"), F.lit(0.0)), 2)
            .cast("decimal(18,2)")
            .alias("total_sales"),
        )
        .orderBy(F.desc("average_rating"), "user_id")
    )


REVIEW_METRICS = ["orders_processed", "sales_amount", "customer_rating", "attendance_percentage"]


def _json_number(field: str):
    """The raw token of ``field`` when the document holds it as a JSON number, else ''."""
    pattern = rf'"{field}"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*[,}}]'
    return F.regexp_extract(F.col("metrics"), pattern, 1)


def review_ingest(reviews: DataFrame, staff: DataFrame) -> DataFrame:
    """Validate review submissions; metrics that are not JSON numbers become 0 (attendance 100)."""
    known = staff.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_user")).when(
        F.col("rating").isNull() | ~F.col("rating").between(1, 5), F.lit("rating")
    )
    judged = reviews.join(known, "user_id", "left").select(
        "id", "metrics", reason.alias("reject_reason")
    )
    metrics = []
    for name in REVIEW_METRICS:
        token = _json_number(name)
        default = 100.0 if name == "attendance_percentage" else 0.0
        number = F.when(_valid_json() & (token != ""), token.cast("double")).otherwise(
            F.lit(default)
        )
        metrics.append(F.when(F.col("reject_reason").isNull(), number).alias(name))
    return judged.select(
        "id", F.col("reject_reason").isNull().alias("accepted"), "reject_reason", *metrics
    )


def review_metrics_json(ingested: DataFrame) -> DataFrame:
    """The stored form of accepted reviews: exactly the four metric keys as JSON text."""
    return ingested.where("accepted").select(
        "id", F.to_json(F.struct(*[F.col(m) for m in REVIEW_METRICS])).alias("metrics_out")
    )


def staff_directory(staff: DataFrame) -> DataFrame:
    """Staff with role name, plus total and active headcount on every row, by full name."""
    counts = staff.agg(
        F.count(F.lit(1)).alias("headcount_total"),
        F.count_if(F.col("is_active")).alias("headcount_active"),
    )
    return (
        staff.crossJoin(counts)
        .select(
            "id",
            "username",
            "full_name",
            "email",
            role_name(F.col("role_id")).alias("role_name"),
            "department_id",
            "is_active",
            "headcount_total",
            "headcount_active",
        )
        .orderBy(F.asc_nulls_last("full_name"), "id")
    )


def staff_headcount(staff: DataFrame) -> DataFrame:
    """Total and active staff as one row."""
    return staff.agg(F.count("*").alias("total_staff"), F.count_if(F.col("is_active")).alias("active_staff"))


def user_directory(staff: DataFrame) -> DataFrame:
    """Accounts with a known role, newest first."""
    return (
        staff.where(F.col("role_id").isin(*ROLE_NAMES))
        .select(
            "id",
            "username",
            "email",
            role_name(F.col("role_id")).alias("role_name"),
            "is_active",
            "last_login",
            "created_at",
        )
        .orderBy(F.desc("created_at"), "id")
        .drop("created_at")
    )


def staff_search(staff: DataFrame, term: str) -> DataFrame:
    """Literal search over name, e-mail and username in any case, and phone as typed."""
    low = term.lower()
    hit = (
        F.lower(F.col("full_name")).contains(low)
        | F.lower(F.col("email")).contains(low)
        | F.lower(F.col("username")).contains(low)
        | F.col("phone").contains(term)
    )
    return staff.where(F.coalesce(hit, F.lit(False))).select("id", "username", "full_name")


def staff_sales_performance(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Paid sales per cashier and waiter; staff without orders stay and sort first."""
    per_waiter = orders.groupBy(F.col("waiter_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders_taken"),
        sum_money("total_amount").alias("total_sales"),
        F.countDistinct(F.to_date("created_at")).alias("days_worked"),
    )
    return (
        staff.where(F.col("role_id").isin(3, 4))
        .select("id", "full_name", "role_id")
        .join(per_waiter, "id", "left")
        .select(
            "id",
            "full_name",
            "role_id",
            F.coalesce(F.col("orders_taken"), F.lit(0)).cast("bigint").alias("orders_taken"),
            "total_sales",
            average(F.col("total_sales"), F.col("orders_taken")).alias("avg_order_value"),
            F.coalesce(F.col("days_worked"), F.lit(0)).cast("bigint").alias("days_worked"),
        )
        .orderBy(F.desc_nulls_first("total_sales"), "id")
    )


def staff_sales_snapshot(orders: DataFrame, staff: DataFrame, n: int = 5) -> DataFrame:
    """Orders and sales of the first ``n`` staff by name; those without sales drop unless all lack them."""
    first = staff.orderBy(F.asc_nulls_last("full_name"), "id").limit(n).select("id", "full_name")
    per_waiter = orders.groupBy(F.col("waiter_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"), sum_money("total_amount").alias("sales")
    )
    joined = first.join(per_waiter, "id", "left").select(
        "id",
        "full_name",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("sales"), zero()).alias("sales"),
    )
    any_sales = joined.agg(F.max(F.col("orders") > 0).alias("_any"))
    return (
        joined.crossJoin(any_sales)
        .where((F.col("orders") > 0) | ~F.coalesce(F.col("_any"), F.lit(False)))
        .drop("_any")
    )


def staff_cards(staff: DataFrame, slots: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per person: schedule count, review count and average rating to one place."""
    sched = (
        slots.where("admitted").groupBy("user_id").agg(F.count(F.lit(1)).alias("schedule_count"))
    )
    stats = _rating_stats(reviews)
    return (
        staff.select(F.col("id").alias("user_id"), "role_id", "department_id")
        .join(sched, "user_id", "left")
        .join(stats, "user_id", "left")
        .select(
            F.col("user_id").alias("id"),
            F.coalesce(role_name(F.col("role_id")), F.lit("Unknown")).alias("role_name"),
            F.coalesce(F.col("department_id").cast("string"), F.lit("Not Assigned")).alias(
                "department"
            ),
            F.coalesce(F.col("schedule_count"), F.lit(0)).cast("bigint").alias("schedule_count"),
            F.coalesce(F.col("total_reviews"), F.lit(0)).cast("bigint").alias("review_count"),
            _mean_rating(1, "decimal(4,1)").alias("average_rating"),
        )
    )


def last_login(staff: DataFrame, logins: DataFrame) -> DataFrame:
    """Each user's ``last_login`` moved to their latest login event when that is later."""
    latest = logins.groupBy(F.col("user_id").alias("id")).agg(F.max("at").alias("_latest"))
    return staff.join(latest, "id", "left").withColumn(
        "last_login", F.greatest(F.col("last_login"), F.col("_latest"))
    ).drop("_latest")


def staff_purge(
    staff: DataFrame, orders: DataFrame, expenses: DataFrame, movements: DataFrame
) -> DataFrame:
    """Purge every staff user not referenced by orders, expenses or stock movements."""
    refs = (
        orders.select(F.col("waiter_id").alias("user_id"), F.lit("o").alias("src"), F.col("id"))
        .unionByName(
            expenses.select(F.col("created_by").alias("user_id"), F.lit("e").alias("src"), "id")
        )
        .unionByName(
            expenses.where(F.col("approved_by") != F.coalesce(F.col("created_by"), F.lit(-1)))
            .select(F.col("approved_by").alias("user_id"), F.lit("e").alias("src"), "id")
        )
        .unionByName(
            movements.select(F.col("created_by").alias("user_id"), F.lit("m").alias("src"), "id")
        )
        .where(F.col("user_id").isNotNull())
    )
    blocking = refs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_blocking"))
    return staff.select(F.col("id").alias("user_id")).join(blocking, "user_id", "left").select(
        "user_id",
        F.col("_blocking").isNull().alias("purged"),
        F.coalesce(F.col("_blocking"), F.lit(0)).cast("bigint").alias("blocking_rows"),
    )


def unique_admission_rounds(requests: DataFrame, key_cols: list[str], checkpoint) -> DataFrame:
    """Admit requests in id order unless an earlier admitted request shares a key value.

    ``requests`` has ``request_id`` and the key columns (null keys never clash).
    Refused requests block nobody, so the outcome is decided in rounds: a
    request that comes first among the undecided on every key is admitted, and
    any undecided request sharing a key with one just admitted is refused.  The
    earliest undecided request is always decided, and in practice a handful of
    rounds settles everything.  Each round is two grouped aggregates and joins;
    ``checkpoint`` cuts the growing lineage between rounds.
    """
    undecided = requests.select("request_id", *key_cols)
    decided = None
    while True:
        firsts = None
        for key in key_cols:
            first = (
                undecided.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.min("request_id").alias("_first"))
            )
            flag = (
                undecided.join(first, key, "left")
                .select(
                    "request_id",
                    (F.col("_first").isNull() | (F.col("_first") == F.col("request_id"))).alias(
                        f"_ok_{key}"
                    ),
                )
            )
            firsts = flag if firsts is None else firsts.join(flag, "request_id")
        ok = F.lit(True)
        for key in key_cols:
            ok = ok & F.col(f"_ok_{key}")
        admitted = firsts.where(ok).select("request_id").join(undecided, "request_id")
        admitted = checkpoint(admitted)
        if admitted.isEmpty():
            break
        clash = None
        for key in key_cols:
            hit = (
                undecided.join(
                    admitted.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_semi"
                )
                .join(admitted.select("request_id"), "request_id", "left_anti")
                .select("request_id")
            )
            clash = hit if clash is None else clash.unionByName(hit)
        clash = clash.distinct()
        round_result = admitted.select("request_id", F.lit(True).alias("admitted")).unionByName(
            clash.select("request_id", F.lit(False).alias("admitted"))
        )
        round_result = checkpoint(round_result)
        decided = round_result if decided is None else checkpoint(decided.unionByName(round_result))
        undecided = checkpoint(undecided.join(round_result, "request_id", "left_anti"))
    if decided is None:
        return requests.select("request_id").limit(0).withColumn("admitted", F.lit(True))
    return decided


def staff_ingest(requests: DataFrame, checkpoint) -> DataFrame:
    """Admit new accounts in id order with unique username and e-mail and pay defaults.

    ``requests`` has ``request_id``, ``username``, ``email``, ``full_name`` and
    ``role_id``; admission is against an empty staff table.
    """
    req = requests
    missing = is_blank(F.col("username")) | is_blank(F.col("email")) | is_blank(F.col("full_name"))
    candidates = req.where(~missing)
    decided = unique_admission_rounds(candidates, ["username", "email"], checkpoint)
    out = req.join(decided, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("admitted"), F.lit(False)).alias("admitted"),
        F.when(missing, F.lit("missing"))
        .when(~F.col("admitted"), F.lit("taken"))
        .alias("reject_reason"),
        "username",
        "role_id",
    )
    ok = F.col("admitted")
    return out.select(
        "request_id",
        "admitted",
        "reject_reason",
        F.when(ok, F.col("username")).alias("username"),
        F.when(ok, F.coalesce(F.col("role_id"), F.lit(4))).cast("bigint").alias("role_id"),
        F.when(ok, F.lit(0)).cast("decimal(10,2)").alias("hourly_rate"),
        F.when(ok, F.lit("full-time")).alias("employment_type"),
        F.when(ok, F.lit(True)).alias("is_active"),
    )



def staff_hours(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Hours and labor cost per staff member and month of clock-in, from paired shifts.

    Completed shifts count towards hours and cost (hours x hourly rate, a
    missing rate as 0); shifts still open are counted separately.
    """
    rates = staff.select(F.col("id").alias("user_id"), "full_name", "hourly_rate")
    done = F.col("status") == "completed"
    per_month = shifts.groupBy("user_id", F.trunc("clock_in", "month").alias("month")).agg(
        F.count_if(done).alias("completed_shifts"),
        F.count_if(~done).alias("open_shifts"),
        F.coalesce(F.sum(F.when(done, F.col("total_hours"))), F.lit(0)).cast("decimal(18,2)").alias("hours"),
    )
    return per_month.join(rates, "user_id", "left").select(
        "user_id",
        "full_name",
        "month",
        "completed_shifts",
        "open_shifts",
        "hours",
        (F.col("hours") * F.coalesce(F.col("hourly_rate"), F.lit(0))).cast("decimal(18,2)").alias("labor_cost"),
    )
