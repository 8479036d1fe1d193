import datetime as dt

from pyspark.sql import functions as F

from tablewise.operators.sequence import next_value, previous_value


def test_neighbours_cross_bucket_edges(spark):
    # Made-up rows: key 1 spans three days with a gap, key 2 has one row.
    t = dt.datetime(2024, 1, 1, 9)
    rows = [
        (1, 1, t), (1, 2, t + dt.timedelta(hours=1)), (1, 3, t + dt.timedelta(days=1)),
        (1, 4, t + dt.timedelta(days=3)), (1, 5, t + dt.timedelta(days=3, hours=2)), (2, 6, t),
    ]
    df = spark.createDataFrame(rows, "k long, seq long, ts timestamp_ntz")
    out = previous_value(df, ["k"], F.to_date("ts"), ["ts", "seq"], "seq", "prev")
    out = next_value(out, ["k"], F.to_date("ts"), ["ts", "seq"], "seq", "next")
    got = {r.seq: (r.prev, r.next) for r in out.collect()}
    assert got == {1: (None, 2), 2: (1, 3), 3: (2, 4), 4: (3, 5), 5: (4, None), 6: (None, None)}
