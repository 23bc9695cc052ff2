"""Declared schemas of the tables the jobs read.  Every field is nullable, as the raw exports are."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACTIVITY_LOG = _schema(
    ("log_id", T.LongType()),
    ("user_id", T.LongType()),
    ("user_activity", T.StringType()),
    ("time_stamp", T.StringType()),
    ("received_at", T.TimestampNTZType()),
)

PURCHASES = _schema(
    ("purchase_id", T.LongType()),
    ("customer", T.LongType()),
    ("product_model", T.StringType()),
    ("purchased_at", T.TimestampNTZType()),
    ("quantity", T.IntegerType()),
    ("unit_price_cents", T.LongType()),
)

PRODUCT_CATALOG = _schema(
    ("product_model", T.StringType()),
    ("brand", T.StringType()),
    ("launched", T.DateType()),
)

CARD_ACCOUNTS = _schema(
    ("card_id", T.LongType()),
    ("customer", T.LongType()),
    ("card_number", T.StringType()),
    ("issued_at", T.TimestampNTZType()),
)

COMPANY_FEED = _schema(
    ("feed_id", T.LongType()),
    ("received_at", T.TimestampNTZType()),
    ("payload", T.StringType()),
)

EMPLOYEES = _schema(
    ("employee_id", T.LongType()),
    ("employee_name", T.StringType()),
    ("department", T.StringType()),
    ("state", T.StringType()),
    ("salary", T.IntegerType()),
    ("age", T.IntegerType()),
)

# The next export of the same staff also says when it was taken.
EMPLOYEES_LATER = T.StructType([*EMPLOYEES.fields, T.StructField("export_date", T.DateType(), True)])

DEPARTMENTS = _schema(("dept_id", T.StringType()), ("dept_name", T.StringType()))

COUNTRIES = _schema(("country_code", T.StringType()), ("country_name", T.StringType()))

# The nested shape of one company document.
COMPANY_PROPERTIES = T.StructType(
    [T.StructField("name", T.StringType(), True), T.StructField("storeSize", T.StringType(), True)]
)
COMPANY_EMPLOYEE = T.StructType(
    [T.StructField("empId", T.LongType(), True), T.StructField("empName", T.StringType(), True)]
)
COMPANY_DOCUMENT = _schema(
    ("id", T.LongType()),
    ("properties", COMPANY_PROPERTIES),
    ("employees", T.ArrayType(COMPANY_EMPLOYEE, True)),
)

BY_NAME = {
    "activity_log": ACTIVITY_LOG,
    "purchases": PURCHASES,
    "product_catalog": PRODUCT_CATALOG,
    "card_accounts": CARD_ACCOUNTS,
    "company_feed": COMPANY_FEED,
    "employees": EMPLOYEES,
    "employees_later": EMPLOYEES_LATER,
    "departments": DEPARTMENTS,
    "countries": COUNTRIES,
}
