"""Streamed loads equal the batch jobs, across a stop and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, duck_connection
from salesmart.plans import sales, star
from salesmart.sources.exports import Exports
from salesmart.streaming import sales as streaming


def _chunks(spark, lines, folder, parts):
    """Write the lines as ``parts`` files in export (line_id) order."""
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = lines.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


STARTERS = ((streaming.stream_fact_sales, "fact", True),
             (streaming.stream_order_totals, "kpis", False),
             (streaming.stream_revenue_trend, "trend", False))


def _run_all(spark, pattern, schema, scratch, e):
    for starter, name, with_catalog in STARTERS:
        root = os.path.join(scratch, name)
        stream = streaming.read_line_stream(spark, pattern, schema, files_per_batch=1)
        args = [spark, stream, e.order_headers, e.customer_accounts]
        if with_catalog:
            args.append(e.product_catalog)
        starter(*args, root, root + "/_checkpoint").awaitTermination()


def test_streamed_facts_and_kpis_survive_restart(spark, small, scratch):
    e = Exports.from_folder(spark, small)
    lines = e.order_lines
    pattern = os.path.join(scratch, "source", "*", "*")
    # The first run sees three files; the second run (same checkpoints) also
    # sees every line again in two more files, so repeats span the runs.
    _chunks(spark, lines, os.path.join(scratch, "source", "first"), 3)
    _run_all(spark, pattern, lines.schema, scratch, e)
    _chunks(spark, lines, os.path.join(scratch, "source", "second"), 2)
    _run_all(spark, pattern, lines.schema, scratch, e)
    con = duck_connection(small)
    root_f, root_k, root_t = (os.path.join(scratch, n) for n in ("fact", "kpis", "trend"))
    assert diff(streaming.read_fact_sales(spark, root_f), con, star.FACT_SALES_SQL) == ""
    assert diff(streaming.read_dim_product(spark, root_f), con, star.DIM_PRODUCT_SQL) == ""
    assert diff(streaming.read_sales_kpis(spark, root_k), con, sales.SALES_KPIS_SQL) == ""
    assert diff(streaming.read_revenue_trend(spark, root_t), con, sales.REVENUE_TREND_SQL) == ""


def test_replayed_epoch_is_written_once(spark, scratch):
    from salesmart.streaming.epochs import EpochStore, exactly_once
    store = EpochStore(spark, scratch)
    batch = spark.createDataFrame([(1, "a")], "k long, v string")
    handle = exactly_once(store, lambda df, epoch: {"t": df})
    handle(batch, 0)
    handle(batch, 0)
    handle(batch, 1)
    assert store.read("t", "k long, v string").count() == 2


def test_streamed_lines_with_padded_headers_keep_their_values(spark, small, scratch):
    lines = Exports.from_folder(spark, small).order_lines.limit(20)
    padded = lines.toDF(*[f" {name} " for name in lines.columns])
    source = os.path.join(scratch, "padded")
    padded.write.parquet(source)
    stream = streaming.read_line_stream(spark, source, padded.schema)
    assert stream.columns == lines.columns
    out = os.path.join(scratch, "read")
    stream.writeStream.format("parquet").option("checkpointLocation", out + "_checkpoint").trigger(
        availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).where("line_id IS NOT NULL AND order_id IS NOT NULL").count() == 20


def test_running_order_totals_call_no_python_for_each_order(spark, small, capsys):
    e = Exports.from_folder(spark, small)
    stream = streaming.read_line_stream(spark, os.path.join(small, "order_lines.parque[t]"), e.order_lines.schema)
    streaming.running_order_totals(stream, star.order_side(e.order_headers, e.customer_accounts)).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_late_line_moves_its_order_over_the_threshold(spark, small, scratch):
    e = Exports.from_folder(spark, small)
    order = e.order_headers.select("order_id").first()[0]
    source = os.path.join(scratch, "lines")
    # Prices made up for the test: 300 first, then 250 on a late line.
    for line, price in ((1, "300.00"), (2, "250.00")):
        spark.createDataFrame([(line, order, "Tea", 1, price)],
                              "line_id long, order_id long, product string, quantity int, unit_price string").coalesce(
            1).write.mode("append").parquet(source)
        lines = spark.read.parquet(source)
        streaming.stream_order_totals(spark, streaming.read_line_stream(spark, source, lines.schema), e.order_headers,
                                      e.customer_accounts, scratch + "/kpis", scratch + "/kpis/_checkpoint").awaitTermination()
        kpis = streaming.read_sales_kpis(spark, scratch + "/kpis").first()
        assert (kpis.total_revenue, kpis.high_value_orders, kpis.total_orders) == ((300, 0, 1) if line == 1 else (550, 1, 1))
