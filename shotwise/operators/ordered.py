"""Order-dependent operators over long per-line series, without one task per line.

A casting line (or a line-and-mold series) can hold a large share of all
shots, so a window partitioned by the series key alone would put that share
into one task.  :func:`series_context` partitions every window by
``(series key, hour of the event time)`` instead, and stitches the hours
together through one small summary: the row count, last row, first and last
valid values and running totals of each hour are carried across hours with a
window over that summary (one row per series and hour), and joined back once.

Rows are ordered by ``(ts, id)`` inside a series.  Frames only run from the
start of a partition to the current row (a descending order looks forward),
which Spark evaluates in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def chunk_of(ts: str) -> Column:
    """The part of its series that a row is in."""
    return F.date_trunc("hour", F.col(ts))


def series_context(df: DataFrame, keys: list[str], ts: str, id_col: str, *, position: str | None = None,
                   previous: tuple[str, Column] | None = None,
                   nearest: list[tuple[str, Column, Column]] = (),
                   running: list[tuple[str, Column]] = ()) -> DataFrame:
    """Add order-dependent columns to every row of ``df``.

    * ``position=name``: 0-based position of the row in its series.
    * ``previous=(name, value)``: ``value`` of the previous row (null on the first).
    * ``nearest=[(name, payload, valid)]``: ``name_before`` / ``name_after`` hold
      ``struct(p, v)`` of the nearest earlier / later row where ``valid`` holds
      (the row itself excluded), ``p`` its position and ``v`` its ``payload``.
    * ``running=[(name, value)]``: running sum of ``value`` including the row.
    """
    keys = list(keys)
    df = df.withColumn(CHUNK, chunk_of(ts))
    w = Window.partitionBy(*keys, CHUNK).orderBy(F.col(ts), F.col(id_col))
    wd = Window.partitionBy(*keys, CHUNK).orderBy(F.col(ts).desc(), F.col(id_col).desc())
    order_key = F.struct(F.col(ts), F.col(id_col))
    df = df.withColumn("_pos_in", F.row_number().over(w) - 1)

    aggs = [F.count("*").alias("_size")]
    if previous:
        aggs.append(F.max_by(previous[1], order_key).alias("_last_row"))
    for name, payload, valid in nearest:
        cand = F.struct(F.col("_pos_in").alias("p"), payload.alias("v"))
        live = F.when(valid, order_key)
        aggs.append(F.max_by(cand, live).alias(f"_lastv_{name}"))
        aggs.append(F.min_by(cand, live).alias(f"_firstv_{name}"))
        aggs.append(F.count_if(valid).alias(f"_nv_{name}"))
    for name, value in running:
        aggs.append(F.sum(value.cast("long")).alias(f"_tot_{name}"))
    summary = df.groupBy(*keys, CHUNK).agg(*aggs)

    cw = Window.partitionBy(*keys).orderBy(F.col(CHUNK))
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    carried = [*keys, CHUNK, "_offset"]
    if previous:
        summary = summary.withColumn("_carry_prev", F.lag("_last_row").over(cw))
        carried.append("_carry_prev")
    for name, _, _ in nearest:
        def glob(c):
            return F.when(F.col(f"_nv_{name}") > 0,
                          F.struct((F.col(f"{c}.p") + F.col("_offset")).alias("p"), F.col(f"{c}.v").alias("v")))
        summary = (summary.withColumn(f"_gl_{name}", glob(f"_lastv_{name}"))
                   .withColumn(f"_gf_{name}", glob(f"_firstv_{name}")))
        summary = (summary.withColumn(f"_cb_{name}", F.last(f"_gl_{name}", ignorenulls=True).over(before))
                   .withColumn(f"_ca_{name}", F.last(f"_gf_{name}", ignorenulls=True).over(after)))
        carried += [f"_cb_{name}", f"_ca_{name}"]
    for name, _ in running:
        summary = summary.withColumn(f"_off_{name}", F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)))
        carried.append(f"_off_{name}")

    out = df.join(summary.select(*carried), [*keys, CHUNK], "left")
    gpos = (F.col("_offset") + F.col("_pos_in")).cast("long")
    if position:
        out = out.withColumn(position, gpos)
    if previous:
        name, value = previous
        out = out.withColumn(name, F.when(F.col("_pos_in") == 0, F.col("_carry_prev"))
                             .otherwise(F.lag(value).over(w)))
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    from_next = wd.rowsBetween(Window.unboundedPreceding, -1)
    for name, payload, valid in nearest:
        cand = F.when(valid, F.struct(gpos.alias("p"), payload.alias("v")))
        out = (out.withColumn(f"{name}_before",
                              F.coalesce(F.last(cand, ignorenulls=True).over(upto_prev), F.col(f"_cb_{name}")))
               .withColumn(f"{name}_after",
                           F.coalesce(F.last(cand, ignorenulls=True).over(from_next), F.col(f"_ca_{name}"))))
    for name, value in running:
        within = F.sum(value.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(name, (F.col(f"_off_{name}") + within).cast("long"))
    drop = [c for c in carried if c not in keys] + ["_pos_in"]
    return out.drop(*drop)
