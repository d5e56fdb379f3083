"""What the sales figures were after each export run, and which late lines moved them.

Figures are refreshed after every run.  A line that arrives later than its
order's other lines changes figures that were already published.  Both jobs
rest on one small table: what each run added to each order, and the order's
running total around it.  No run is computed twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.running import running_sums
from salesmart.plans.sales import HIGH_VALUE_THRESHOLD, TAX_RATE, TAX_TYPE, TOTAL_TYPE
from salesmart.plans.star import sold_lines, sql_price


def exported_sales(lines: DataFrame, orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Distinct lines that have an order header and an export time, with amount and ``exported_at``."""
    return sold_lines(lines).select("line_id", "order_id", "sales_amount").join(
        exports.select("line_id", "exported_at").distinct(), "line_id").join(
        orders.select("order_id").distinct(), "order_id", "left_semi")


def order_steps(sales: DataFrame) -> DataFrame:
    """One row per order and run that brought lines of it.

    Columns: order_id, exported_at, ``first_exported_at`` (the order's earliest
    run), ``total_before`` and ``total_after``: the order's revenue without and
    with the run's lines.
    """
    by_run = sales.groupBy("order_id", "exported_at").agg(F.sum("sales_amount").alias("added"))
    order = Window.partitionBy("order_id").orderBy("exported_at")  # an order has one row a run at most
    upto = F.sum("added").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return by_run.select("order_id", "exported_at", F.first("exported_at").over(order).alias("first_exported_at"),
                         (upto - F.col("added")).cast(TOTAL_TYPE).alias("total_before"),
                         upto.cast(TOTAL_TYPE).alias("total_after"))


def late_line_report(lines: DataFrame, orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Lines exported after their order's first run, with the order's total before and after that run."""
    sales = exported_sales(lines, orders, exports)
    late = order_steps(sales).where("exported_at > first_exported_at")
    return sales.join(late, ["order_id", "exported_at"]).select(
        "line_id", "order_id", "first_exported_at", "exported_at", "sales_amount", "total_before", "total_after")


def kpi_history(lines: DataFrame, orders: DataFrame, exports: DataFrame,
                threshold: Decimal = HIGH_VALUE_THRESHOLD, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """The four headline KPIs after each export run, from the lines exported until then.

    Each run's changes are summed first: new revenue, new orders, and orders
    whose total crosses ``threshold``.  Runs then add up in time order; one that
    brings no sale repeats the figures before it.
    """
    before, after = F.col("total_before"), F.col("total_after")
    new = F.col("exported_at") == F.col("first_exported_at")
    was_high, is_high = ~new & (before >= F.lit(threshold)), after >= F.lit(threshold)
    zero = F.lit(0).cast(TOTAL_TYPE)
    changes = order_steps(exported_sales(lines, orders, exports)).groupBy(F.col("exported_at").alias("refreshed_at")).agg(
        F.sum(after - before).alias("total_revenue"),
        F.sum(is_high.cast("long") - was_high.cast("long")).alias("high_value_orders"),
        F.sum(F.when(is_high, after).otherwise(zero) - F.when(was_high, before).otherwise(zero)).alias("estimated_tax"),
        F.count_if(new).alias("total_orders"))
    figures = ["total_revenue", "high_value_orders", "estimated_tax", "total_orders"]
    runs = exports.select(F.col("exported_at").alias("refreshed_at")).distinct()
    every = runs.join(changes, "refreshed_at", "left").select(
        "refreshed_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])
    return running_sums(every, "refreshed_at", figures, F.to_date("refreshed_at")).select(
        "refreshed_at", F.col("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"), "high_value_orders",
        (F.col("estimated_tax").cast(TOTAL_TYPE) * F.lit(tax_rate)).cast(TAX_TYPE).alias("estimated_tax"), "total_orders")


# ------------------------------------------------------------ reference SQL

_EXPORTED_SQL = f"""
WITH exported AS (
  SELECT l.line_id, l.order_id, e.exported_at, CAST(l.quantity * {sql_price('l.unit_price')} AS DECIMAL(19,4)) AS sales_amount
  FROM (SELECT DISTINCT line_id, order_id, quantity, unit_price FROM order_lines) l
  JOIN (SELECT DISTINCT line_id, exported_at FROM line_exports) e USING (line_id)
  WHERE l.order_id IN (SELECT order_id FROM order_headers)
)
"""

LATE_LINE_REPORT_SQL = _EXPORTED_SQL + """
SELECT line_id, order_id, first_exported_at, exported_at, sales_amount,
       CAST(total_after - same_run AS DECIMAL(38,4)) AS total_before, CAST(total_after AS DECIMAL(38,4)) AS total_after
FROM (SELECT *, min(exported_at) OVER (PARTITION BY order_id) AS first_exported_at,
             sum(sales_amount) OVER (PARTITION BY order_id ORDER BY exported_at) AS total_after,
             sum(sales_amount) OVER (PARTITION BY order_id, exported_at) AS same_run FROM exported)
WHERE exported_at > first_exported_at
"""

KPI_HISTORY_SQL = _EXPORTED_SQL + """
, runs AS (SELECT DISTINCT exported_at AS refreshed_at FROM line_exports),
totals AS (SELECT r.refreshed_at, e.order_id, sum(e.sales_amount) AS total
           FROM runs r JOIN exported e ON e.exported_at <= r.refreshed_at GROUP BY ALL)
SELECT r.refreshed_at, CAST(coalesce(sum(total), 0) AS DECIMAL(38,4)) AS total_revenue,
       count(*) FILTER (WHERE total >= 500) AS high_value_orders,
       CAST(coalesce(sum(total) FILTER (WHERE total >= 500), 0) * 0.10 AS DECIMAL(38,6)) AS estimated_tax,
       count(order_id) AS total_orders
FROM runs r LEFT JOIN totals t ON t.refreshed_at = r.refreshed_at GROUP BY r.refreshed_at
"""
