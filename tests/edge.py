"""A tiny, invented order desk with known answers.

Every value here is made up for the tests: company names, products and
prices only exercise the cleaning and joining rules (spaced headers are not
modelled, since trim_headers has its own test).
"""

from __future__ import annotations

from salesmart.sources.exports import Exports

LINES = [
    # line_id, order_id, product, quantity, unit_price
    (1, 1, "Tea", 10, "20.00 €"),
    (2, 1, "Jam", 30, "10"),
    (3, 2, "Oven", 1, "1,200.50 €"),
    (4, 3, "Tea", 0, "20"),
    (5, 3, "Jam", 1, "499.99"),
    (6, 4, "Tea", 5, "40"),
    (7, 9, "Salt", 2, "3"),
    (8, 6, "Rice", 4, "25"),
]

ORDERS = [
    # order_id, customer, employee, order_date, shipped_date, ship_country
    (1, "Acme", "Ann Lee", "01/15/2024", "1/20/2024", "Spain"),
    (2, "Borel", "Ann  Lee", "2/3/2024 09:30:00", None, "Japan"),
    (3, "Acme", None, "2/3/2024", "soon", None),
    (4, "Ghost", "Bo Park", "12/31/2023", "01/02/2024", "France"),
    (5, "Borel", "Bo Park", "03/01/2025", "03/02/2025", "Peru"),
    (6, "Cedar", "Ann Lee", "02/29/2024", "03/01/2024", "Spain"),
]

CUSTOMERS = [
    # customer_id, company, country, city
    (10, "Acme", "France", "Lyon"),
    (11, "Borel", "Japan", "Kyoto"),
    (12, "Cedar", None, None),
    (13, "Dune", "Brazil", "Recife"),
]

CATALOG = [
    # product_id, product_name, category
    (100, "Tea", "Drinks"),
    (101, "Jam", "Spreads, Sweet"),
    (102, "Rice", None),
    (103, "Salt", "Spices"),
    (104, "Flour", "Baking"),
]

STAFF = [
    # employee_id, first_name, last_name, job_title
    (1, "Ann", "Lee", "Sales Representative"),
    (2, "Bo", "Park", "Sales Manager"),
]


def exports(spark) -> Exports:
    return Exports(
        order_lines=spark.createDataFrame(
            LINES, "line_id long, order_id long, product string, quantity int, unit_price string"),
        order_headers=spark.createDataFrame(
            ORDERS, "order_id long, customer string, employee string, order_date string, "
                    "shipped_date string, ship_country string"),
        customer_accounts=spark.createDataFrame(
            CUSTOMERS, "customer_id long, company string, country string, city string"),
        product_catalog=spark.createDataFrame(
            CATALOG, "product_id long, product_name string, category string"),
        staff=spark.createDataFrame(
            STAFF, "employee_id long, first_name string, last_name string, job_title string"),
    )
