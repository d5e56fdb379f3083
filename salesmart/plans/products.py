"""The product performance matrix: price, quantity and revenue per product.

``product_lines`` carries each sold line with a named product and its
implied unit price (amount / quantity, dividing by 1 where the quantity is
0, so a zero-quantity line has price 0).  The matrix averages that price
with every line weighing the same, sums quantities and sums revenue
exactly.  The report scales revenue to 0..1 for colour, sizes bubbles by
quantity and flags the top three products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_currency
from salesmart.operators.materialize import materialize
from salesmart.operators.topk import top_k
from salesmart.plans.star import SALES_CTE, sql_price

TOP_PRODUCTS = 3
BUBBLE_DIVISOR = 5.0


def product_lines(sales: DataFrame) -> DataFrame:
    """Sold lines with a non-null product name, with the implied unit price.

    ``sales`` is :func:`salesmart.plans.star.sales_lines` output, whose
    ``product`` is the dimension's product name for the line's key.
    """
    divisor = F.when(F.col("quantity") == 0, F.lit(1)).otherwise(F.col("quantity"))
    return (sales.where(F.col("product").isNotNull())
            .select(F.col("product").alias("product_name"), "category", "quantity", "sales_amount",
                    (F.col("sales_amount").cast("double") / divisor.cast("double")).alias("unit_price")))


def product_lines_from_star(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The same lines over stored warehouse tables (fact joined to dim_product)."""
    joined = fact.join(products, "product_key", "inner").where(F.col("product_name").isNotNull())
    divisor = F.when(F.col("quantity") == 0, F.lit(1)).otherwise(F.col("quantity"))
    return joined.select("product_name", "category", "quantity", "sales_amount",
                         (F.col("sales_amount").cast("double") / divisor.cast("double")).alias("unit_price"))


def product_matrix(lines: DataFrame) -> DataFrame:
    """Per product: plain mean unit price, total quantity, exact revenue."""
    # Each line's price as an exact decimal quotient, summed exactly and
    # divided once: the mean does not depend on how rows are partitioned.
    divisor = F.when(F.col("quantity") == 0, F.lit(1)).otherwise(F.col("quantity"))
    exact_price = F.col("sales_amount") / divisor
    return lines.groupBy("product_name").agg(
        (F.sum(exact_price).cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_unit_price"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sales_amount").cast("decimal(38,4)").alias("revenue"))


def top_products(matrix: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products with the most revenue, with all their measures."""
    return top_k(matrix, "revenue", "product_name", k)


def _scaled(matrix: DataFrame) -> tuple[Column, Column]:
    """Colour intensity and bubble size, for a select over ``matrix``."""
    limits = matrix.agg(F.struct(F.min("revenue").alias("lo"), F.max("revenue").alias("hi"))).scalar()
    span = (limits["hi"] - limits["lo"]).cast("double")
    intensity = F.when(span > 0, (F.col("revenue") - limits["lo"]).cast("double") / span).otherwise(F.lit(0.0))
    return intensity.alias("intensity"), (F.col("quantity").cast("double") / F.lit(BUBBLE_DIVISOR)).alias("bubble_size")


def revenue_intensity(matrix: DataFrame) -> DataFrame:
    """Revenue scaled to 0..1 between the least and greatest product, and bubble size.

    The range comes from a scalar subquery over the matrix; every product
    gets 0 when all revenues are equal.
    """
    return matrix.select("product_name", *_scaled(matrix))


def product_report(lines: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Every product's measures, colour intensity, bubble size and top-k flag."""
    # The range, the top products and the report all read the matrix.
    matrix = materialize(product_matrix(lines))
    best = top_products(matrix, k).select("product_name", F.lit(True).alias("is_top"))
    # best holds at most k rows.
    return (matrix.select("product_name", "avg_unit_price", "quantity", "revenue", *_scaled(matrix))
            .join(F.broadcast(best), "product_name", "left")
            .withColumn("is_top", F.coalesce("is_top", F.lit(False))))


def product_margin(matrix: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each product earned after its standard cost.

    The cost is that of the catalogue entry with the least id among those of the
    product's exact name that state one; without any, cost and margin are null.
    """
    costs = catalog.where("product_name IS NOT NULL AND standard_cost IS NOT NULL").groupBy(
        F.col("product_name").alias("entry")).agg(F.min(F.struct("product_id", "standard_cost")).alias("least")).select(
        "entry", clean_currency("least.standard_cost").alias("unit_cost"))
    cost = (F.col("quantity") * F.col("unit_cost")).cast("decimal(38,4)")
    return matrix.join(costs, matrix["product_name"] == costs["entry"], "left").select(
        "product_name", "quantity", "revenue", "unit_cost", cost.alias("cost"),
        (F.col("revenue") - cost).cast("decimal(38,4)").alias("margin"))


def product_clusters(matrix: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group products by unit price, quantity and revenue with k-means.

    Features are log-scaled (all three measures are heavy-tailed) and then
    standardised, so no measure dominates the distance.  Spark ML's k-means
    runs distributed; the result is one row per product with its cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = matrix.select(
        "product_name", "avg_unit_price", "quantity", "revenue",
        F.log1p(F.greatest(F.col("avg_unit_price"), F.lit(0.0))).alias("_f_price"),
        F.log1p(F.greatest(F.col("quantity").cast("double"), F.lit(0.0))).alias("_f_qty"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("_f_rev"))
    assembled = VectorAssembler(inputCols=["_f_price", "_f_qty", "_f_rev"], outputCol="_raw",
                                handleInvalid="keep").transform(feats)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("product_name", "avg_unit_price", "quantity", "revenue",
                                          F.col("cluster").cast("int").alias("cluster"))


# ------------------------------------------------------------ reference SQL

_LINES = """
, pl AS (SELECT product AS product_name, category, quantity, sales_amount,
                sales_amount::DOUBLE / (CASE WHEN quantity = 0 THEN 1 ELSE quantity END)::DOUBLE AS unit_price
         FROM sales WHERE product IS NOT NULL)
"""

_MATRIX = _LINES + """
, mx AS (SELECT product_name, avg(unit_price) AS avg_unit_price, CAST(sum(quantity) AS BIGINT) AS quantity,
                CAST(sum(sales_amount) AS DECIMAL(38,4)) AS revenue FROM pl GROUP BY product_name)
"""

PRODUCT_LINES_SQL = SALES_CTE + _LINES + "SELECT * FROM pl"

PRODUCT_MATRIX_SQL = SALES_CTE + _MATRIX + "SELECT * FROM mx"

TOP_PRODUCTS_SQL = SALES_CTE + _MATRIX + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
       product_name, avg_unit_price, quantity, revenue
FROM mx ORDER BY revenue DESC, product_name LIMIT 3
"""

REVENUE_INTENSITY_SQL = SALES_CTE + _MATRIX + """
, b AS (SELECT min(revenue) AS lo, max(revenue) AS hi FROM mx)
SELECT product_name,
       CASE WHEN (hi - lo)::DOUBLE > 0 THEN (revenue - lo)::DOUBLE / (hi - lo)::DOUBLE ELSE 0.0 END AS intensity,
       quantity::DOUBLE / 5.0 AS bubble_size
FROM mx, b
"""

PRODUCT_REPORT_SQL = SALES_CTE + _MATRIX + """
, b AS (SELECT min(revenue) AS lo, max(revenue) AS hi FROM mx),
t AS (SELECT product_name FROM mx ORDER BY revenue DESC, product_name LIMIT 3)
SELECT mx.product_name, avg_unit_price, quantity, revenue,
       CASE WHEN (hi - lo)::DOUBLE > 0 THEN (revenue - lo)::DOUBLE / (hi - lo)::DOUBLE ELSE 0.0 END AS intensity,
       quantity::DOUBLE / 5.0 AS bubble_size,
       mx.product_name IN (SELECT product_name FROM t) AS is_top
FROM mx, b
"""

PRODUCT_MARGIN_SQL = SALES_CTE + _MATRIX + f"""
, costs AS (SELECT product_name AS entry, {sql_price('arg_min(standard_cost, product_id)')} AS unit_cost
            FROM product_catalog WHERE standard_cost IS NOT NULL GROUP BY product_name)
SELECT product_name, quantity, revenue, unit_cost, CAST(quantity * unit_cost AS DECIMAL(38,4)) AS cost,
       CAST(revenue - quantity * unit_cost AS DECIMAL(38,4)) AS margin
FROM mx LEFT JOIN costs ON entry = product_name
"""
