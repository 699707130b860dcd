"""Seat allocation by merit and ranked preference, and subject changes.

Allocation rule: students are served one at a time in priority order (GPA
descending, NULL last, then id); each takes the first usable choice, in
ascending preference, whose subject still has a seat. With one priority
order shared by every subject, that sequential result is the unique stable
matching, which deferred acceptance reaches with set operations:

1. every student applies to their best choice;
2. a subject with more applicants than seats sets its cutoff to the
   priority of the last applicant that fits and turns the rest away;
3. those apply to their best choice whose cutoff they meet, and step 2
   repeats until no subject is over capacity.

Taking all first choices before any second choice is a different (wrong)
rule: a strong student's second choice beats a weak student's first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_row_number
from ledgerline.operators.sequential import previous_value, running_total
from ledgerline.session import work_root


def usable_choices(choices: DataFrame, students: DataFrame, subjects: DataFrame,
                   max_rank: int = 5) -> DataFrame:
    """One row per (student, subject) at its best rank 1..max_rank, for known
    students and subjects with seats; exact repeats count once."""
    seats = subjects.where(F.col("remaining_seats") > 0).select("subject_id")
    return (choices.where(F.col("preference").between(1, max_rank))
            .join(seats, "subject_id", "left_semi")
            .join(students.select("student_id"), "student_id", "left_semi")
            .groupBy("student_id", "subject_id").agg(F.min("preference").alias("preference")))


def priority_ranks(students: DataFrame) -> DataFrame:
    """Student id with its 1-based priority (GPA descending, NULL last, id)."""
    return global_row_number(students.select("student_id", "gpa"),
                             [F.col("gpa").desc_nulls_last(), F.col("student_id")], "prio")


def first_choices(usable: DataFrame) -> DataFrame:
    """Each student's best choice: lowest preference, then subject."""
    return (usable.groupBy("student_id", "prio")
            .agg(F.min(F.struct("preference", "subject_id")).alias("_c"))
            .select("student_id", "prio", "_c.subject_id", "_c.preference"))


def allocate(students: DataFrame, subjects: DataFrame, choices: DataFrame,
             max_rank: int = 5) -> DataFrame:
    """One row per student: subject_id and preference used, NULL when unallotted.

    A round moves only the students whom a crowded subject turned away; all
    others keep their place. The k-th best applicant of a subject is found by a
    running count over a range-partitioned sort, so a popular subject is
    split across tasks instead of sorted in one.
    """
    work_root(students.sparkSession)
    ranks = priority_ranks(students)
    capacity = subjects.select("subject_id", F.col("remaining_seats").alias("cap"))
    usable = (usable_choices(choices, students, subjects, max_rank)
              .join(ranks.select("student_id", "prio"), "student_id")
              .checkpoint(eager=True))
    cutoffs = capacity.select("subject_id", F.lit(None).cast("long").alias("cutoff"))
    proposals = first_choices(usable).checkpoint(eager=True)
    while True:
        load = proposals.groupBy("subject_id").agg(F.count("*").alias("_n"))
        over = load.join(capacity, "subject_id").where(F.col("_n") > F.col("cap"))
        if over.isEmpty():
            break
        crowded = proposals.join(over.select("subject_id", "cap"), "subject_id")
        placed = running_total(crowded.withColumn("_one", F.lit(1)), "subject_id",
                               ["prio"], "_one", "_pos")
        fresh = (placed.where(F.col("_pos") == F.col("cap"))
                 .select("subject_id", F.col("prio").alias("_new")))
        cutoffs = (cutoffs.join(fresh, "subject_id", "left")
                   .select("subject_id", F.coalesce("_new", "cutoff").alias("cutoff"))
                   .checkpoint(eager=True))
        displaced = placed.where(F.col("_pos") > F.col("cap")).select("student_id")
        open_to = (usable.join(displaced, "student_id", "left_semi").join(cutoffs, "subject_id")
                   .where(F.col("cutoff").isNull() | (F.col("prio") <= F.col("cutoff"))))
        proposals = (proposals.join(displaced, "student_id", "left_anti")
                     .unionByName(first_choices(open_to)).checkpoint(eager=True))
    return (students.select("student_id")
            .join(proposals.select("student_id", "subject_id", "preference"), "student_id", "left"))


def allocation_summary(allotted: DataFrame, students: DataFrame, subjects: DataFrame
                       ) -> DataFrame:
    """Per subject: seats at start, allotted, left, and the lowest GPA admitted."""
    per = (allotted.where(F.col("subject_id").isNotNull())
           .join(students.select("student_id", "gpa"), "student_id")
           .groupBy("subject_id").agg(F.count("*").alias("allotted"),
                                      F.min("gpa").alias("cutoff_gpa")))
    return (subjects.select("subject_id", F.col("remaining_seats").alias("start_seats"))
            .join(per, "subject_id", "left")
            .select("subject_id", "start_seats",
                    F.coalesce("allotted", F.lit(0)).cast("long").alias("allotted"),
                    (F.col("start_seats") - F.coalesce("allotted", F.lit(0))).cast("long")
                    .alias("seats_left"), "cutoff_gpa"))


def change_assignments(requests: DataFrame, student: str = "student_id",
                       subject: str = "requested_subject_id",
                       order: tuple[str, ...] = ("requested_at", "request_id"),
                       id_col: str = "request_id") -> DataFrame:
    """Apply subject-change requests in order to an empty history.

    A request adds a row when the student has no valid row or its subject
    differs from the valid one; the old row becomes invalid. The valid subject
    after a request is always its subject, so a request adds a row exactly
    when its subject differs from the student's previous request (NULL
    requests ignored), and a student's last added row is the valid one.
    """
    live = requests.where(F.col(subject).isNotNull())
    with_prev = previous_value(live, student, list(order), subject, "_prev")
    added = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(subject)))
    last = added.groupBy(student).agg(F.max_by(id_col, F.struct(*order)).alias("_last"))
    return (added.join(last, student)
            .select(id_col, student, F.col(subject).alias("subject_id"),
                    (F.col(id_col) == F.col("_last")).alias("is_valid")))
