"""Seat allocation against a brute-force sequential model; subject changes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerline.operators.allocation import allocate, change_assignments
from ledgerline.plans import seats
from tests.conftest import compare, duck_for


def sequential_model(students, subjects, choices, max_rank=5):
    """Serve students one by one in priority order (the rule as stated)."""
    seats_left = {s: r for s, _, _, r in subjects}
    best = {}
    for sid, sub, pref in set(choices):
        if 1 <= pref <= max_rank and sub in seats_left and sid in {s[0] for s in students}:
            key = (sid, sub)
            best[key] = min(best.get(key, pref), pref)
    by_student = {}
    for (sid, sub), pref in best.items():
        by_student.setdefault(sid, []).append((pref, sub))
    order = sorted(students, key=lambda s: (s[2] is None, -(s[2] or 0), s[0]))
    result = {}
    for sid, _, _, _, _ in order:
        result[sid] = (None, None)
        for pref, sub in sorted(by_student.get(sid, [])):
            if seats_left[sub] > 0:
                seats_left[sub] -= 1
                result[sid] = (sub, pref)
                break
    return result


def _frames(spark, students, subjects, choices):
    return (spark.createDataFrame(students, "student_id long, student_name string, gpa double, "
                                            "branch string, section string"),
            spark.createDataFrame(subjects, "subject_id string, subject_name string, "
                                            "max_seats int, remaining_seats int"),
            spark.createDataFrame(choices, "student_id long, subject_id string, preference int"))


def test_strong_second_choice_beats_weak_first_choice(spark):
    students = [(1, "a", 9.0, None, None), (2, "b", 8.0, None, None), (3, "c", 7.0, None, None)]
    subjects = [("X", "x", 1, 1), ("Y", "y", 1, 1)]
    choices = [(1, "X", 1), (1, "Y", 2), (2, "X", 1), (2, "Y", 2), (3, "Y", 1)]
    got = {r.student_id: (r.subject_id, r.preference)
           for r in allocate(*_frames(spark, students, subjects, choices)).collect()}
    assert got == {1: ("X", 1), 2: ("Y", 2), 3: (None, None)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_cases_match_sequential_rule(spark, seed):
    rnd = random.Random(seed)
    students = [(i, f"s{i}", rnd.choice([None, *[x / 2 for x in range(8, 20)]]), None, None)
                for i in range(40)]
    subjects = [(f"S{j}", "n", 5, rnd.randint(0, 4)) for j in range(6)]
    choices = [(rnd.randrange(42), f"S{rnd.randrange(7)}", rnd.randint(0, 6)) for _ in range(150)]
    want = sequential_model(students, subjects, choices)
    got = {r.student_id: (r.subject_id, r.preference)
           for r in allocate(*_frames(spark, students, subjects, choices)).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_allocation_on_stored_tables(spark, sf_dir, odd_dir, where):
    base = sf_dir if where == "sf0.01" else odd_dir
    con = duck_for(base)
    want = sequential_model(con.execute("SELECT * FROM students").fetchall(),
                            con.execute("SELECT * FROM subjects").fetchall(),
                            con.execute("SELECT * FROM seat_choices").fetchall())
    got = {r.student_id: (r.subject_id, r.preference)
           for r in seats.allocate_seats(spark, base).collect()}
    assert got == want
    summary = seats.seat_allocation_summary(spark, base).collect()
    assert all(r.seats_left >= 0 for r in summary)


def test_change_requests_example(spark):
    t = dt.datetime(1999, 8, 1)
    rows = [(1, 7, "A", t), (2, 7, "B", t), (3, 7, "B", t), (4, 7, None, t), (5, 7, "A", t)]
    df = spark.createDataFrame(rows, "request_id long, student_id long, "
                                     "requested_subject_id string, requested_at timestamp_ntz")
    got = sorted(tuple(r) for r in change_assignments(df).collect())
    assert got == [(1, 7, "A", False), (2, 7, "B", False), (5, 7, "A", True)]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_change_assignments_match_sql(spark, sf_dir, odd_dir, where):
    base = sf_dir if where == "sf0.01" else odd_dir
    compare(seats.change_subject_assignments(spark, base), duck_for(base),
            seats.CHANGE_SUBJECT_ASSIGNMENTS_SQL)
