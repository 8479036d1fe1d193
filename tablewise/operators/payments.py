"""Orders settled against the payments recorded for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.money import money, sum_money, zero


def payment_reconciliation(orders: DataFrame, payments: DataFrame, methods: DataFrame) -> DataFrame:
    """What every order received, what is still owed or due back, and whether its stored status agrees.

    Only completed payments count.  Change is given for cash alone, so what was paid too
    much by other means makes an order ``overpaid``.  Payments are added up per order before
    they meet the orders.
    """
    cash = methods.where("type = 'cash'").select(F.col("id").alias("payment_method_id"), F.lit(True).alias("is_cash"))
    received = (
        payments.where("status = 'completed'").join(cash, "payment_method_id", "left").groupBy("order_id").agg(
            F.count("*").alias("n"), sum_money("amount").alias("received"), sum_money("tip_amount").alias("tips"),
            sum_money(F.when(F.col("is_cash"), F.col("amount"))).alias("cash"),
        )
    )
    known = orders.select(F.col("id").alias("order_id"), money("total_amount").alias("total_amount"), "payment_status").join(received, "order_id", "left")
    known = known.withColumns({c: F.coalesce(F.col(c), zero()) for c in ("received", "tips", "cash")})
    excess = F.greatest(F.col("received") - F.col("total_amount"), zero())
    known = known.withColumn("excess", money(excess))
    known = known.withColumn("change_due", money(F.greatest(F.least("excess", "cash"), zero())))
    known = known.withColumn("outstanding", money(F.greatest(F.col("total_amount") - F.col("received"), zero())))
    outcome = (
        F.when(F.col("n").isNull(), "unpaid").when(F.col("outstanding") > 0, "short")
        .when(F.col("excess") > F.col("change_due"), "overpaid").otherwise("settled")
    )
    known = known.withColumn("outcome", outcome)
    is_paid = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    return known.select(
        "order_id", "total_amount", "received", "tips", "change_due", "outstanding", "outcome",
        (is_paid == F.col("outcome").isin("settled", "overpaid")).alias("status_agrees"),
    )


def payments_without_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, whatever their status, whose order does not exist."""
    return payments.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti").select(*payments.columns)
