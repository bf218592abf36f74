"""Declared shape of the marketplace tables and the rules they must meet.

The five tables form a snowflake: payments -> projects -> client accounts,
freelancers and categories.  The declared limits here drive the integrity
checks, the typed reads and the empty-table definitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType(), False),
    T.StructField("category_name", T.StringType(), False),
])

CLIENT_ACCOUNTS = T.StructType([
    T.StructField("client_id", T.StringType(), False),
    T.StructField("client_name", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
])

FREELANCERS = T.StructType([
    T.StructField("freelancer_id", T.StringType(), False),
    T.StructField("freelancer_name", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("hourly_rate", MONEY, False),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType(), False),
    T.StructField("client_id", T.StringType(), True),
    T.StructField("freelancer_id", T.StringType(), True),
    T.StructField("category_id", T.LongType(), True),
    T.StructField("title", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("budget", MONEY, False),
    T.StructField("start_date", T.DateType(), False),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType(), False),
    T.StructField("project_id", T.LongType(), True),
    T.StructField("amount", MONEY, False),
    T.StructField("payment_date", T.DateType(), False),
])

# Incoming payments as delivered, before conversion to the payments types.
PAYMENT_FEED = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("project_id", T.LongType(), True),
    T.StructField("amount", T.StringType(), True),
    T.StructField("payment_date", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), False),
])

# Parents before children: the order tables are written in.
LOAD_ORDER = ("categories", "client_accounts", "freelancers", "projects", "payments")

# Children before parents: the order tables are dropped in.
DROP_ORDER = ("payments", "projects", "categories", "freelancers", "client_accounts")

SCHEMAS = {
    "categories": CATEGORIES,
    "client_accounts": CLIENT_ACCOUNTS,
    "freelancers": FREELANCERS,
    "projects": PROJECTS,
    "payments": PAYMENTS,
    "payment_feed": PAYMENT_FEED,
}

PRIMARY_KEYS = {
    "categories": "category_id",
    "client_accounts": "client_id",
    "freelancers": "freelancer_id",
    "projects": "project_id",
    "payments": "payment_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("projects", "client_id", "client_accounts", "client_id"),
    ("projects", "freelancer_id", "freelancers", "freelancer_id"),
    ("projects", "category_id", "categories", "category_id"),
    ("payments", "project_id", "projects", "project_id"),
)

# Required non-key columns per table.
REQUIRED = {
    "categories": ("category_name",),
    "client_accounts": ("client_name", "country", "email"),
    "freelancers": ("freelancer_name", "email", "hourly_rate"),
    "projects": ("title", "status", "budget", "start_date"),
    "payments": ("amount", "payment_date"),
}

# Declared maximum lengths in characters.
MAX_LENGTH = {
    "categories": {"category_name": 50},
    "client_accounts": {"client_name": 100, "country": 50, "email": 100},
    "freelancers": {"freelancer_name": 100, "email": 100},
    "projects": {"title": 100, "status": 20},
}

# Columns holding UUID keys or references.
UUID_COLUMNS = {
    "client_accounts": ("client_id",),
    "freelancers": ("freelancer_id",),
    "projects": ("client_id", "freelancer_id"),
}

# The two allowed project statuses.
STATUSES = ("Completed", "In Progress")

# The seven service categories, with ids 1-7 in this order.
CATEGORY_NAMES = (
    "Web Development",
    "Mobile Development",
    "Graphic Design",
    "Copywriting",
    "SEO",
    "Data Analysis",
    "DevOps",
)

# Hyphenated 8-4-4-4-12 hexadecimal form, either letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def column_list(table: str) -> str:
    """Declared column names of a table, comma-separated in declared order."""
    return ",".join(SCHEMAS[table].fieldNames())
