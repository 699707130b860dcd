"""Declared schemas of the stored tables.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters without sampling the data.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(19, 4)


def _schema(spec: str) -> StructType:
    kinds = {
        "bigint": LongType(), "int": IntegerType(), "string": StringType(),
        "double": DoubleType(), "money": MONEY, "date": DateType(),
        "ts": TimestampNTZType(), "bool": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    # Order entry system.
    "buyers": _schema(
        "customer_id bigint, customer_code string, title string, first_name string, "
        "middle_name string, last_name string, company_name string, email string, "
        "phone string, fax string, address_line string, city string, "
        "state_province string, country_region string, postal_code string, "
        "latitude double, longitude double, created_at ts, modified_at ts"),
    "makers": _schema(
        "supplier_id bigint, company_name string, contact_name string, "
        "country_region string, phone string"),
    "products": _schema(
        "product_id bigint, name string, product_number string, category string, "
        "subcategory string, supplier_id bigint, quantity_per_unit string, "
        "list_price money, units_in_stock int, units_on_order int, reorder_level int, "
        "discontinued_date ts, sell_start_date ts"),
    "staff": _schema(
        "employee_id bigint, national_id string, manager_id bigint, first_name string, "
        "last_name string, title string, hire_date date, salary int"),
    "order_headers": _schema(
        "sales_order_id bigint, revision_number int, order_date ts, due_date ts, "
        "ship_date ts, status int, online_order bool, customer_id bigint, "
        "employee_id bigint, ship_to_city string, ship_to_country_region string, "
        "ship_to_postal_code string, sub_total money, tax_amt money, freight money, "
        "comment string, loaded_at ts"),
    "order_lines": _schema(
        "sales_order_id bigint, sales_order_detail_id bigint, product_id bigint, "
        "order_qty int, unit_price money, unit_price_discount money, "
        "carrier_tracking_number string, modified_at ts"),
    "order_requests": _schema(
        "request_id bigint, requested_at ts, action string, sales_order_id bigint, "
        "product_id bigint, unit_price money, quantity int, discount money"),
    "customer_loads": _schema(
        "customer_id bigint, load_date date, customer_name string, address string, "
        "city string, state string, phone_number string, email string"),
    # Course-seat registry.
    "students": _schema(
        "student_id bigint, student_name string, gpa double, branch string, section string"),
    "subjects": _schema(
        "subject_id string, subject_name string, max_seats int, remaining_seats int"),
    "seat_choices": _schema("student_id bigint, subject_id string, preference int"),
    "allotment_requests": _schema(
        "request_id bigint, student_id bigint, requested_subject_id string, requested_at ts"),
    # Star-schema sales tables.
    "region": _schema("r_regionkey int, r_name string"),
    "nation": _schema("n_nationkey int, n_name string, n_regionkey int"),
    "customer": _schema(
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
        "c_mktsegment string"),
    "supplier": _schema(
        "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"),
    "part": _schema(
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"),
    "orders": _schema(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate ts, o_orderpriority string"),
    "lineitem": _schema(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate ts"),
    "events": _schema(
        "event_id bigint, ts ts, user_id bigint, event_type string, value double, "
        "props string"),
}

# Declared keys of the raw tables, used by the constraint checks.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "buyers": ("customer_id",),
    "products": ("product_id",),
    "makers": ("supplier_id",),
    "staff": ("employee_id",),
    "subjects": ("subject_id",),
    "students": ("student_id",),
    "order_headers": ("sales_order_id", "revision_number"),
    "order_lines": ("sales_order_detail_id",),
    "customer_loads": ("customer_id", "load_date"),
    "seat_choices": ("student_id", "subject_id"),
}

# Declared references between the raw tables: (child, column, parent, column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("order_headers", "employee_id", "staff", "employee_id"),
    ("staff", "manager_id", "staff", "employee_id"),
    ("products", "supplier_id", "makers", "supplier_id"),
    ("order_lines", "sales_order_id", "order_headers", "sales_order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_requests", "product_id", "products", "product_id"),
    ("seat_choices", "student_id", "students", "student_id"),
    ("seat_choices", "subject_id", "subjects", "subject_id"),
]
