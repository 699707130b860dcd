"""Reports over the staff table: name filters, the reporting tree, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import contains_letter
from ledgerline.operators.tree import ancestor_chains, classify_tree_nodes, direct_reports
from ledgerline.sources import read_table


def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff")


def staff_first_name_contains_a(spark: SparkSession, base_dir: str,
                                letter: str = "a") -> DataFrame:
    return (_staff(spark, base_dir).where(contains_letter("first_name", letter))
            .select("employee_id", "first_name", "last_name", "title"))


STAFF_FIRST_NAME_CONTAINS_A_SQL = """
SELECT employee_id, first_name, last_name, title FROM staff
WHERE contains(first_name, 'a') OR contains(first_name, 'A')"""


def staff_with_supervisor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with the supervisor's names (NULL at the top)."""
    staff = _staff(spark, base_dir)
    boss = staff.select(F.col("employee_id").alias("_boss"),
                        F.col("first_name").alias("manager_first_name"),
                        F.col("last_name").alias("manager_last_name"))
    return (staff.join(boss, staff["manager_id"] == boss["_boss"], "left")
            .select("employee_id", "first_name", "last_name", "manager_id",
                    "manager_first_name", "manager_last_name"))


STAFF_WITH_SUPERVISOR_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.manager_id,
       m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM staff e LEFT JOIN staff m ON m.employee_id = e.manager_id"""


def manager_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return direct_reports(_staff(spark, base_dir), "employee_id", "manager_id",
                          ("first_name", "last_name"))


MANAGER_REPORT_COUNTS_SQL = """
SELECT c.manager_id, s.first_name, s.last_name, c.report_count
FROM (SELECT manager_id, count(*) AS report_count FROM staff
      WHERE manager_id IS NOT NULL GROUP BY 1) c
LEFT JOIN staff s ON s.employee_id = c.manager_id"""


def managers_over_4_reports(spark: SparkSession, base_dir: str, above: int = 4) -> DataFrame:
    return manager_report_counts(spark, base_dir).where(F.col("report_count") > above)


MANAGERS_OVER_4_REPORTS_SQL = MANAGER_REPORT_COUNTS_SQL + " WHERE c.report_count > 4"


def classify_staff_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_tree_nodes(_staff(spark, base_dir), "employee_id", "manager_id")


CLASSIFY_STAFF_TREE_SQL = """
SELECT employee_id,
       CASE WHEN manager_id IS NULL THEN 'Root'
            WHEN employee_id IN (SELECT manager_id FROM staff WHERE manager_id IS NOT NULL)
            THEN 'Inner' ELSE 'Leaf' END AS node_type
FROM staff"""


def staff_reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return ancestor_chains(_staff(spark, base_dir), "employee_id", "manager_id")


STAFF_REPORTING_CHAIN_SQL = """
WITH RECURSIVE chain(employee_id, ancestor_id, depth, path) AS (
  SELECT employee_id, manager_id, 1, [employee_id, manager_id] FROM staff
  WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT c.employee_id, s.manager_id, c.depth + 1, list_append(c.path, s.manager_id)
  FROM chain c JOIN staff s ON s.employee_id = c.ancestor_id
  WHERE s.manager_id IS NOT NULL AND NOT list_contains(c.path, s.manager_id))
SELECT employee_id, ancestor_id, depth FROM chain"""


def swap_name_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last name swapped in one projection (both read the old values)."""
    staff = _staff(spark, base_dir)
    return staff.select(
        *[F.col("last_name").alias("first_name") if c == "first_name"
          else F.col("first_name").alias("last_name") if c == "last_name"
          else F.col(c) for c in staff.columns])


SWAP_NAME_COLUMNS_SQL = """
SELECT employee_id, national_id, manager_id, last_name AS first_name, first_name AS last_name,
       title, hire_date, salary FROM staff"""

# Job titles pivoted into columns, as stored, with their output column names.
TITLE_COLUMNS = [
    ("Vice President, Sales", "vice_president"),
    ("Regional Sales Manager", "regional_manager"),
    ("Sales Manager", "sales_manager"),
    ("Sales Representative", "representative"),
    ("Inside Sales Coordinator", "coordinator"),
]


def title_name_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One column per title; the n-th name (sorted ignoring case, then as
    stored) of each title sits on row n, shorter columns padded with NULL.

    Staff is a fixed-size table, so numbering within a title by a window is
    bounded; the pivot lists its values up front to avoid a distinct pass.
    """
    titles = [t for t, _ in TITLE_COLUMNS]
    named = (_staff(spark, base_dir).where(F.col("title").isin(titles))
             .select("title", F.concat_ws(" ", "first_name", "last_name").alias("name")))
    w = Window.partitionBy("title").orderBy(F.lower("name"), "name")
    numbered = named.withColumn("row_no", F.row_number().over(w).cast("bigint"))
    pivoted = numbered.groupBy("row_no").pivot("title", titles).agg(F.first("name"))
    return pivoted.select("row_no", *[F.col(f"`{t}`").alias(c) for t, c in TITLE_COLUMNS])


TITLE_NAME_PIVOT_SQL = """
WITH n AS (
  SELECT title, concat_ws(' ', first_name, last_name) AS name,
         row_number() OVER (PARTITION BY title
                            ORDER BY lower(concat_ws(' ', first_name, last_name)),
                                     concat_ws(' ', first_name, last_name)) AS row_no
  FROM staff)
SELECT row_no,
  max(name) FILTER (WHERE title = 'Vice President, Sales') AS vice_president,
  max(name) FILTER (WHERE title = 'Regional Sales Manager') AS regional_manager,
  max(name) FILTER (WHERE title = 'Sales Manager') AS sales_manager,
  max(name) FILTER (WHERE title = 'Sales Representative') AS representative,
  max(name) FILTER (WHERE title = 'Inside Sales Coordinator') AS coordinator
FROM n WHERE title IN ('Vice President, Sales', 'Regional Sales Manager', 'Sales Manager',
                       'Sales Representative', 'Inside Sales Coordinator')
GROUP BY row_no"""


def truncation_error(df: DataFrame, col: str) -> DataFrame:
    """Ceiling of the true mean minus the mean of values with their last
    decimal digit dropped; shortened values that are empty or 0 are left out."""
    text = F.col(col).cast("string")
    shortened = F.expr(f"substring(cast({col} AS string), 1, "
                       f"length(cast({col} AS string)) - 1)").try_cast("bigint")
    short_value = F.when(shortened != 0, shortened.cast("double"))
    return df.where(text.isNotNull()).agg(
        F.ceil(F.avg(F.col(col).cast("double")) - F.avg(short_value))
        .cast("bigint").alias("truncation_error"))


def salary_truncation_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return truncation_error(_staff(spark, base_dir), "salary")


SALARY_TRUNCATION_ERROR_SQL = """
SELECT CAST(ceil(avg(salary::DOUBLE) - avg(CASE WHEN s <> 0 THEN s::DOUBLE END)) AS BIGINT)
       AS truncation_error
FROM (SELECT salary, TRY_CAST(left(salary::VARCHAR, length(salary::VARCHAR) - 1) AS BIGINT) AS s
      FROM staff WHERE salary IS NOT NULL)"""
