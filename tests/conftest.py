"""Shared fixtures: a local Spark session, the stored test tables, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session
from ledgerline.sources.schemas import SCHEMAS

TABLES = ["buyers", "makers", "products", "staff", "order_headers", "order_lines",
          "order_requests", "customer_loads", "students", "subjects", "seat_choices",
          "allotment_requests", "region", "nation", "customer", "supplier", "part",
          "orders", "lineitem", "events"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session("ledgerline-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    """Equal, to the last digit for decimals; floating-point values may round differently."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b and isinstance(a, decimal.Decimal) == isinstance(b, decimal.Decimal)


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


#: DuckDB's names for the types of Spark columns.
TYPES = {"bigint": {"BIGINT", "HUGEINT"}, "int": {"INTEGER"}, "string": {"VARCHAR"}, "date": {"DATE"},
         "double": {"DOUBLE"}, "boolean": {"BOOLEAN"}, "timestamp_ntz": {"TIMESTAMP"}}


def assert_same_columns(df, found):
    """Names and types agree with those of a DuckDB result."""
    for (name, kind), (want, other, *_) in zip(df.dtypes, found.description, strict=True):
        assert name == want
        if kind.startswith("decimal"):
            assert str(other).startswith("DECIMAL"), f"{name}: {kind}, {other}"
        else:
            assert str(other) in TYPES.get(kind, {str(other)}), f"{name}: {kind}, {other}"


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def compare(df, con, sql, ordered: bool = False):
    found = con.execute(sql)
    assert_same_columns(df, found)
    assert_same_rows(df.collect(), found.fetchall(), ordered)


def write_shop(spark, folder, **tables) -> str:
    """Tables made up for a test: a list of rows for each name, columns left out are NULL."""
    for name, rows in tables.items():
        columns = SCHEMAS[name].names
        (spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])
         .write.parquet(f"{folder}/{name}.parquet"))
    return str(folder)


def shop_rows(baskets) -> dict[str, list[dict]]:
    """Tables with these orders: (customer, year, country, products); each order line comes twice."""
    day, one = dt.datetime(2020, 1, 1), decimal.Decimal(1)
    headers = [{"sales_order_id": i, "revision_number": 1, "order_date": day.replace(year=year),
                "customer_id": customer, "ship_to_country_region": country, "loaded_at": day}
               for i, (customer, year, country, _) in enumerate(baskets)]
    bought = [(i, p) for i, (*_, products) in enumerate(baskets) for p in products]
    lines = [{"sales_order_id": i, "sales_order_detail_id": k, "product_id": p, "order_qty": k % 5 or None,
              "unit_price": one * p, "unit_price_discount": one / 4, "modified_at": day}
             for k, (i, p) in enumerate(bought)]
    return {"order_headers": headers, "order_lines": lines * 2,
            "buyers": [{"customer_id": c} for c in {b[0] for b in baskets}],
            "products": [{"product_id": p, "category": f" c{p % 3}" if p % 3 else None}
                         for p in {p for _, p in bought}]}
