"""Course-seat jobs: merit allocation, its per-subject summary, subject changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.allocation import allocate, allocation_summary, change_assignments
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot


def _allocation(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, ...]:
    students = read_table(spark, base_dir, "students")
    subjects = read_table(spark, base_dir, "subjects")
    result = allocate(students, subjects, read_table(spark, base_dir, "seat_choices"))
    result = write_snapshot(result, f"{out_dir}/result")
    write_snapshot(result.where(F.col("subject_id").isNotNull()), f"{out_dir}/allotments")
    write_snapshot(result.where(F.col("subject_id").isNull()).select("student_id"),
                   f"{out_dir}/unallotted")
    summary = allocation_summary(result, students, subjects)
    summary = write_snapshot(summary, f"{out_dir}/remaining_seats")
    return result, summary


def allocate_seats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes allotments, unallotted students and remaining seats; returns
    one row per student with the subject and preference used."""
    return _allocation(spark, base_dir, out_dir or new_run_dir(spark, "allocate_seats"))[0]


def seat_allocation_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    return _allocation(spark, base_dir, out_dir or new_run_dir(spark, "allocate_seats"))[1]


def change_subject_assignments(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "subject_assignments")
    history = change_assignments(read_table(spark, base_dir, "allotment_requests"))
    return write_snapshot(history, f"{out_dir}/history")


def subject_rosters_after_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None
                                  ) -> DataFrame:
    """Each subject's enrolment after allocation and all change requests.

    Allotted students start with a valid assignment, to which the requests are then
    applied as to any history. Writes that history and the enrolled students by subject.
    """
    out_dir = out_dir or new_run_dir(spark, "subject_rosters")
    subjects = read_table(spark, base_dir, "subjects")
    allotted = allocate_seats(spark, base_dir, f"{out_dir}/allocation").where(
        F.col("subject_id").isNotNull())
    requests = read_table(spark, base_dir, "allotment_requests")
    # An allotment comes before every request; no request has this number.
    first = allotted.select(F.lit(-1).cast("long").alias("request_id"), "student_id",
                            F.col("subject_id").alias("requested_subject_id"),
                            F.lit("0001-01-01").cast("timestamp_ntz").alias("requested_at"))
    history = write_snapshot(change_assignments(requests.select(first.columns).unionByName(first)),
                             f"{out_dir}/history")
    enrolled = history.where("is_valid").select("subject_id", "student_id")
    write_snapshot(enrolled.orderBy("subject_id", "student_id"), f"{out_dir}/enrolled")

    moves = (allotted.select("student_id", F.col("subject_id").alias("start"))
             .join(enrolled.withColumnRenamed("subject_id", "end"), "student_id", "full"))
    stayed = F.coalesce(F.col("start") == F.col("end"), F.lit(False)).cast("long")
    # One row for the subject left or kept and one for the subject reached.
    sides = F.array(*[F.struct(F.col(side).alias("subject_id"), F.lit(side == "start").alias("starts"))
                      for side in ("start", "end")])
    counts = (moves.select(stayed.alias("stayed"), F.explode(sides).alias("s"))
              .groupBy("s.subject_id", "s.starts")
              .agg(F.count("*").alias("students"), F.sum("stayed").alias("stayed")))
    per = counts.groupBy("subject_id").agg(*[
        F.sum(F.when(F.col("starts") == starts, value).otherwise(0)).alias(name)
        for name, starts, value in [
            ("allotted", True, F.col("students")), ("enrolled", False, F.col("students")),
            ("moved_out", True, F.col("students") - F.col("stayed")),
            ("moved_in", False, F.col("students") - F.col("stayed"))]])
    names = ["allotted", "moved_out", "moved_in", "enrolled"]
    return subjects.join(per, "subject_id", "left").na.fill(0, names).select(
        "subject_id", *names, (F.col("remaining_seats") - F.col("enrolled")).alias("seats_left"))


CHANGE_SUBJECT_ASSIGNMENTS_SQL = """
WITH r AS (SELECT *, lag(requested_subject_id) OVER (PARTITION BY student_id
                                                     ORDER BY requested_at, request_id) AS prev
           FROM allotment_requests WHERE requested_subject_id IS NOT NULL),
a AS (SELECT * FROM r WHERE prev IS NULL OR prev <> requested_subject_id)
SELECT request_id, student_id, requested_subject_id AS subject_id,
       row_number() OVER (PARTITION BY student_id ORDER BY requested_at DESC, request_id DESC) = 1
         AS is_valid
FROM a"""
