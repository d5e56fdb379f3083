"""salesmart: a sales warehouse and dashboard engine on Spark DataFrames.

The package reads the order desk's raw exports (order lines, order headers,
customer accounts, product catalogue, staff), cleans their prices and dates,
builds a star schema (``dim_product``, ``dim_customer``, ``fact_sales``) and
answers the dashboard's questions as lazy DataFrames.

Layout:

* ``sources``   -- reading and writing tables: Parquet exports, CSV, JDBC and
  versioned warehouse loads.
* ``functions`` -- column expressions: currency and date parsing, seeded
  draws, display formatting.
* ``operators`` -- reusable DataFrame operators: dense numbering without a
  single-partition window, skew-aware lookups, top-k.
* ``plans``     -- the warehouse, dashboard, product, audit and
  augmentation jobs, each a function from DataFrames to a DataFrame.
* ``streaming`` -- Structured Streaming versions of the fact load, the KPIs
  and the revenue trend.
* ``jobs``      -- one entry point per job, taking a session and a folder of
  exports.
"""

__version__ = "0.1.0"
