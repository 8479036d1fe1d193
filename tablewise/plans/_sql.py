"""Fragments for the DuckDB statements that restate what a job computes.

The statements are written against the source tables under their own names and
serve as independent checks of the Spark jobs.  DuckDB divides decimals in
floating point, so averages and percentages are rounded in integer cents here.
"""

from __future__ import annotations


def avg_sql(total: str, count: str) -> str:
    """``total / count`` rounded half away from zero to cents, null when count is 0."""
    cents = f"CAST(ROUND(({total}) * 100) AS HUGEINT)"
    return (
        f"CASE WHEN ({count}) > 0 THEN CAST(CAST(SIGN({cents}) * ((2 * ABS({cents}) + ({count})) "
        f"// (2 * ({count}))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END"
    )


def pct_sql(part: str, whole: str) -> str:
    """``part / whole x 100`` rounded half away from zero to 2 places, null when whole is 0."""
    p = f"CAST(ROUND(({part}) * 100) AS HUGEINT)"
    w = f"CAST(ROUND(({whole}) * 100) AS HUGEINT)"
    return (
        f"CASE WHEN {w} <> 0 THEN CAST(CAST(SIGN({p}) * SIGN({w}) * ((2 * ABS({p}) * 10000 + ABS({w})) "
        f"// (2 * ABS({w}))) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) END"
    )


def ratio_sql(num: str, den: str, places: int, precision: str = "DECIMAL(10,2)") -> str:
    """``num / den`` of integers rounded half away from zero to ``places``; null when den is 0."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST(CAST(SIGN({num}) * ((2 * ABS(CAST({num} AS HUGEINT)) * {scale} + ({den})) "
        f"// (2 * ({den}))) AS DECIMAL(38,0)) / {scale} AS {precision}) END"
    )


ORDERS = "(SELECT DISTINCT * FROM pos_orders)"
LINES = "(SELECT DISTINCT * FROM pos_order_lines)"
REQUESTS = "(SELECT DISTINCT * FROM service_requests)"


def shifts_cte() -> str:
    """CTE ``shifts``: clock punches paired per user in ``(ts, seq)`` order.

    A punch is accepted when its kind differs from the previous punch's kind
    (no open shift at the start); each accepted clock-in is closed by the next
    accepted punch when that is a clock-out.
    """
    hours = ratio_sql("(epoch_us(nts) - epoch_us(ts))", "3600000000", 2)
    return f"""
punches AS (SELECT DISTINCT * FROM service_requests WHERE kind IN ('clock_in', 'clock_out')),
judged AS (SELECT subject_id AS user_id, seq, ts, kind,
                  kind <> COALESCE(LAG(kind) OVER (PARTITION BY subject_id ORDER BY ts, seq), 'clock_out') AS ok
           FROM punches),
paired AS (SELECT user_id, seq, ts, kind,
                  LEAD(kind) OVER (PARTITION BY user_id ORDER BY ts, seq) AS nk,
                  LEAD(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS nts
           FROM judged WHERE ok),
shifts AS (SELECT user_id, seq AS clock_in_seq, ts AS clock_in,
                  CASE WHEN nk = 'clock_out' THEN nts END AS clock_out,
                  CASE WHEN nk = 'clock_out' THEN {hours} END AS total_hours,
                  CASE WHEN nk = 'clock_out' THEN 'completed' ELSE 'active' END AS status
           FROM paired WHERE kind = 'clock_in'),
labor AS (SELECT CAST(s.clock_in AS DATE) AS day,
                 CAST(SUM(s.total_hours * COALESCE(u.hourly_rate, 0)) AS DECIMAL(22,4)) AS labor_cost
          FROM shifts s LEFT JOIN staff_users u ON u.id = s.user_id
          WHERE s.status = 'completed' GROUP BY 1)"""
