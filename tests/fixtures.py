"""Small invented star-schema rows aimed at the tricky cases: per-row rounding,
namesake reps, null subcategory, month-boundary sales, zero and repeated targets,
an empty day and spelling variants. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll import schemas

T0 = dt.datetime(1995, 1, 1)


def products(spark):
    rows = [
        (1, "Board", "Hardware", "Boards", D("100.00"), D("60.00"), True, T0),
        (2, "Cable", "Hardware", None, D("10.05"), D("10.00"), True, T0),
        (3, "Paper", "Office", "Paper", D("20.00"), D("5.00"), False, T0),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def customers(spark):
    rows = [
        (1, "Customer One", None, "Northtown", "N State", "North", "Consumer", T0),
        (2, "Customer Two", None, "Southtown", "S State", "South", "Corporate", T0),
    ]
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def reps(spark):
    rows = [
        (1, "Rep A", "Inside", None, "South", True),
        (2, "Rep B", "Field", None, "North", True),
        (3, "Rep A", "Inside", None, "East", False),
        (4, "Rep D", "Field", None, "West", True),
    ]
    return spark.createDataFrame(rows, schemas.SALES_REPS)


def targets(spark, extra=()):
    rows = [
        (11, 1, dt.date(2024, 3, 1), D("1000.00"), 10),
        (12, 2, dt.date(2024, 3, 15), D("0.00"), 5),
        (13, 4, dt.date(2024, 3, 1), D("500.00"), 5),
        *extra,
    ]
    return spark.createDataFrame(rows, schemas.TARGETS)


def sales(spark, extra=()):
    ts = dt.datetime
    rows = [
        (1, ts(2024, 2, 29, 23, 59, 59), 1, 1, 1, 2, D("100.00"), D("0.00"), D("60.00"),
         "Completed", "Direct"),
        (2, ts(2024, 3, 1, 0, 0, 0), 1, 1, 1, 3, D("100.00"), D("0.10"), D("60.00"),
         "Completed", "Online"),
        (3, ts(2024, 3, 15, 10, 0, 0), 2, 2, 1, 1, D("10.05"), D("0.10"), D("10.00"),
         "Completed", "Direct"),
        (4, ts(2024, 3, 15, 11, 0, 0), 2, 2, 3, 1, D("10.05"), D("0.50"), D("10.00"),
         "Completed", "Direct"),
        (5, ts(2024, 3, 15, 12, 0, 0), 1, 3, 2, 5, D("20.00"), D("0.15"), D("5.00"),
         "Returned", "Partner"),
        (6, ts(2024, 3, 15, 23, 59, 59), 1, 1, 2, 1, D("104.00"), D("0.00"), D("60.00"),
         "Pending", "Online"),
        *extra,
    ]
    return spark.createDataFrame(rows, schemas.SALE_HISTORY)
