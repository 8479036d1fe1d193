"""Payment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators import payments
from tablewise.plans._sql import ORDERS
from tablewise.sources.store import new_snapshot_path, write_parquet
from tablewise.sources.tables import Venue


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Settle every order from its recorded payments; payments that match no order are written apart."""
    v = Venue(spark, root)
    paid_in = v.table("payments")
    write_parquet(payments.payments_without_order(v.raw("pos_orders"), paid_in), new_snapshot_path(spark, f"{v.scope}/payments_without_order"))
    return payments.payment_reconciliation(v.orders, paid_in, v.table("payment_methods"))


PAYMENT_RECONCILIATION_SQL = f"""
WITH p AS (SELECT p.order_id, COUNT(*) AS n, SUM(amount) AS received, SUM(COALESCE(tip_amount, 0)) AS tips,
                  COALESCE(SUM(amount) FILTER (WHERE m.type = 'cash'), 0) AS cash
           FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN payment_methods m ON m.id = p.payment_method_id
           WHERE p.status = 'completed' GROUP BY 1),
o AS (SELECT o.id, o.total_amount, o.payment_status, p.n, COALESCE(p.received, 0) AS received, COALESCE(p.tips, 0) AS tips, COALESCE(p.cash, 0) AS cash
      FROM {ORDERS} o LEFT JOIN p ON p.order_id = o.id),
c AS (SELECT *, GREATEST(0, received - total_amount) AS excess, GREATEST(0, total_amount - received) AS outstanding,
             GREATEST(0, LEAST(received - total_amount, cash)) AS change_due FROM o),
d AS (SELECT *, CASE WHEN n IS NULL THEN 'unpaid' WHEN outstanding > 0 THEN 'short' WHEN excess > change_due THEN 'overpaid' ELSE 'settled' END AS outcome FROM c)
SELECT id AS order_id, total_amount, received, tips, change_due, outstanding, outcome,
       (payment_status IS NOT DISTINCT FROM 'paid') = (outcome IN ('settled', 'overpaid')) AS status_agrees
FROM d
"""
