"""Property tests: set-based operators equal plain sequential models."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.allocation import allocate
from ledgerline.operators.sequential import stock_admission

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 12)), min_size=1, max_size=40),
       st.integers(0, 30))
def test_stock_fold_equals_sequential(spark, requests, stock):
    rows = [(i, p, i, q, stock) for i, (p, q) in enumerate(requests)]
    df = spark.createDataFrame(rows, "rid long, p long, t long, q long, s0 long")
    got = {r.rid: (r.admitted, r.stock_after)
           for r in stock_admission(df, "p", ["t"], "rid", "q", "s0").collect()}
    left, want = {}, {}
    for i, (p, q) in enumerate(requests):
        s = left.get(p, stock)
        ok = q > 0 and s >= q
        left[p] = s - q if ok else s
        want[i] = (ok, left[p])
    assert got == want


@SETTINGS
@given(st.lists(st.sampled_from([None, 5.0, 6.5, 7.0, 9.0]), min_size=1, max_size=12),
       st.lists(st.integers(0, 3), min_size=1, max_size=4),
       st.lists(st.tuples(st.integers(0, 12), st.integers(0, 4), st.integers(0, 6)),
                max_size=40))
def test_allocation_equals_serving_one_by_one(spark, gpas, seats, choices):
    students = [(i, f"s{i}", g, None, None) for i, g in enumerate(gpas)]
    subjects = [(f"S{j}", "n", 9, c) for j, c in enumerate(seats)]
    prefs = [(s, f"S{j}", r) for s, j, r in choices]
    left = {f"S{j}": c for j, c in enumerate(seats)}
    best = {}
    for s, sub, r in set(prefs):
        if 1 <= r <= 5 and sub in left and s < len(gpas):
            best[(s, sub)] = min(best.get((s, sub), r), r)
    want = {}
    for sid, _, g, _, _ in sorted(students, key=lambda x: (x[2] is None, -(x[2] or 0), x[0])):
        want[sid] = (None, None)
        for r, sub in sorted((r, sub) for (s, sub), r in best.items() if s == sid):
            if left[sub] > 0:
                left[sub] -= 1
                want[sid] = (sub, r)
                break
    frames = (spark.createDataFrame(students, "student_id long, student_name string, gpa double, "
                                              "branch string, section string"),
              spark.createDataFrame(subjects, "subject_id string, subject_name string, "
                                              "max_seats int, remaining_seats int"),
              spark.createDataFrame(prefs or [(0, "S0", 9)],
                                    "student_id long, subject_id string, preference int"))
    got = {r.student_id: (r.subject_id, r.preference) for r in allocate(*frames).collect()}
    assert got == want
