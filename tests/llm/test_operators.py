"""Corpus operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import (attention, language, licenses, mixing, near_duplicates, packing, pages,
                            scoring, suffixes, vector_search, winnowing)


def _texts(docs):
    return [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]


def _without_repeats(rows, length=50):
    """Byte by byte: what stays of each text."""
    first = {}
    for i, text in rows:
        for a in range(len(text) - length + 1):
            key = text[a:a + length]
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    out = []
    for i, text in rows:
        gone = bytearray(len(text))
        for a in range(len(text) - length + 1):
            if first[text[a:a + length]] < (math.inf if i is None else i):
                gone[a:a + length] = b"\1" * length
        out.append((i, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def test_repeats_match_brute_force(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP_BYTES", 9000)
    cut = suffixes.remove_repeats(odd_docs)
    got = [(r.doc_id, bytes(r.kept)) for r in cut.collect()]
    assert Counter(got) == Counter(_without_repeats(_texts(odd_docs)))
    assert suffixes.remove_repeats(no_docs).count() == 0


def test_repeats_match_brute_force_on_random_texts(make_docs, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP_BYTES", 500)
    draw = random.Random(5)
    pool = ["".join(draw.choices("ab ", k=80)) for _ in range(6)]
    docs = make_docs([(i, "".join(draw.choices(pool, k=3))[draw.randrange(40):])
                      for i in range(40)])
    got = [(r.doc_id, bytes(r.kept)) for r in suffixes.remove_repeats(docs).collect()]
    assert Counter(got) == Counter(_without_repeats(_texts(docs)))


def test_simhash_matches_definition(odd_docs):
    for _, text in _texts(odd_docs):
        words = text.lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text, 3) % 2**64 == want


def test_near_links_join_all_close_values(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(63) for _ in range(60)}
    for value in list(values):
        for _ in range(6):
            value ^= 1 << draw.randrange(63)
            values.add(value)
    values = sorted(values)
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in values], "v long"), 2)
    group = {v: v for v in values}

    def join(a, b):
        a, b = group[a], group[b]
        for v in values:
            if group[v] == b:
                group[v] = a

    for a, b in links.collect():
        assert (a ^ b).bit_count() <= 2
        join(a, b)
    for i, a in enumerate(values):
        for b in values[:i]:
            assert (a ^ b).bit_count() > 2 or group[a] == group[b]


def test_groups_take_the_smallest_id(odd_docs, no_docs):
    found = near_duplicates.near_duplicates(odd_docs, 3, 2)
    groups = {(r.doc_id, r.component_id) for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert {(3, 3), (4, 3), (5, 3), (7, 7), (8, 7)} <= groups
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_languages_are_told_apart(make_docs, odd_docs, no_docs):
    english = make_docs([(i, "the cat and the dog went with this thing to that house") for i in
                         range(5)])
    german = make_docs([(i, "der Hund und die Katze gingen mit dem Ding nicht in das Haus") for i in
                        range(5)], "de")
    profiles = language.language_profiles(english.union(german))
    texts = make_docs([(1, "the other thing with the hat"), (2, "das ist nicht der Hund"), (3, None),
                       (4, "123 !!")])
    got = {r.doc_id: r.lang_pred for r in language.identify_language(texts, profiles).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language.identify_language(odd_docs, profiles).count() == odd_docs.count()
    assert language.language_profiles(no_docs).count() == 0
    assert "WindowGroupLimit" in profiles._jdf.queryExecution().executedPlan().toString()


def test_mix_comes_near_its_targets(make_docs, odd_docs, no_docs):
    draw = random.Random(1)
    docs = make_docs([(i, "w " * draw.randrange(1, 200)) for i in range(900)])
    rows = mixing.mix_sources(docs, (5, 2, 1)).collect()
    taken = Counter()
    for r in rows:
        taken[r.source, r.target] += r.copies * r.size
        assert 0 <= r.copies <= 3
    assert all(abs(words - target) <= 200 for (_, target), words in taken.items())
    assert math.isclose(sum(t for _, t in taken), sum(r.size for r in rows))
    again = mixing.mix_sources(docs.repartition(7), (5, 2, 1)).collect()
    assert Counter(rows) == Counter(again)
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).count() == 0


def test_sequences_hold_every_word_once(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, capacity=100).collect()
    held = Counter()
    for r in rows:
        assert r.n_words == sum(r.lengths) == len(r.text.encode().split()) <= 100
        for doc, length in zip(r.doc_ids, r.lengths):
            held[doc] += length
    want = Counter()
    for i, text in _texts(odd_docs):
        want[i] += len(text.split())
    assert held == +want
    assert packing.pack_documents(no_docs).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 3], [1, 0, 1, 0], 10) == [[0, 3], [1, 2]]


def test_best_fit_matches_a_plain_search(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BINS", 4)
    draw = random.Random(11)
    for _ in range(200):
        sizes = sorted(draw.choices(range(1, 21), k=60), reverse=True)
        marks = [1 << draw.randrange(4) | draw.choice([0, 1 << draw.randrange(4, 20)]) for _ in sizes]
        limits = {1: draw.randrange(2, 5), 2: 100}
        bins = []
        for item, size in enumerate(sizes):
            def fits(held):
                inside = [marks[i] for i in held]
                return sum(sizes[i] for i in held) + size <= 20 and all(
                    sum(m >> b & 1 for m in inside) < limits.get(1 << b, 1)
                    for b in range(20) if marks[item] >> b & 1)
            able = [held for held in bins if fits(held)]
            if able:
                max(able, key=lambda held: sum(sizes[i] for i in held)).append(item)
            else:
                bins.append([item])
        assert packing.best_fit(sizes, marks, 20, limits) == bins


def test_a_single_source_fills_its_sequences(make_docs):
    start = time.process_time()
    sizes = [10] * 100_000
    assert len(packing.best_fit(sizes, [1] * len(sizes), 1000, {1: 4})) == 25_000
    assert len(packing.best_fit(sizes, [1] * len(sizes), 1000)) == 100_000
    assert time.process_time() - start < 30
    # Made-up documents of different words, all of source s0.
    docs = make_docs([(3 * i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(400)])
    rows = packing.pack_documents(docs, capacity=100).collect()
    assert [r.n_words for r in rows] == [100] * 80
    assert packing.pack_documents(docs, capacity=100, per_source=2).count() == 200


def test_near_copies_share_no_sequence(make_docs):
    draw = random.Random(8)
    pages = [[f"w{draw.randrange(5000)}" for _ in range(150)] for _ in range(12)]
    # Made-up near copies: one word of each page changed. Sources differ.
    docs = make_docs([(2 * i + j, " ".join([*page[:70], f"changed{j}", *page[71:]]))
                      for i, page in enumerate(pages) for j in range(2)])
    held = [r.doc_ids for r in packing.pack_documents(docs, capacity=1000).collect()]
    assert sorted(d for ids in held for d in ids) == list(range(24))
    assert all(len({d // 2 for d in ids}) == len(ids) for ids in held)
    assert max(map(len, held)) > 1


def test_license_phrases_and_notices(make_docs, odd_docs, no_docs):
    docs = make_docs([(1, "Under the MIT License. under the mit license"), (2, None),
                      (3, "x Licensed under the Apache License, Version 2.0."), (4, "CC BY"),
                      (4, "CC BY")])
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                  for r in licenses.scan_licenses(docs).collect())
    assert got == Counter([(1, 8, 2, 0, 4, "mit"), (2, 0, 0, None, None, ""),
                           (3, 9, 1, 4, 4, "apache-2"), (4, 2, 0, None, None, ""),
                           (4, 2, 0, None, None, "")])
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0


def test_notices_may_hold_other_words(make_docs):
    docs = make_docs([(1, "Licensed under the Apache Software License, Version 2.0"),
                      (2, "Released under the GNU Lesser General Public License"),
                      (3, "Released under the GNU General Public License"),
                      (4, "Version 2.0 of this, licensed under the thing"),
                      (5, "This work is licensed under a Creative Commons Attribution-NonCommercial "
                          "4.0 International License")])
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: "apache-2", 2: "", 3: "gpl", 4: "", 5: ""}


def test_shared_passage_shares_a_fingerprint(make_docs, odd_docs, no_docs):
    draw = random.Random(2)
    shared = [f"s{draw.random()}" for _ in range(winnowing.RUN + winnowing.WINDOW - 1)]
    rows = [(i, " ".join([*(f"{i}-{j}" for j in range(9 * i)), *shared, "end", f"{i}"]))
            for i in range(1, 6)]
    kept = [{k["hash"] for k in r.kept} for r in
            winnowing.with_fingerprint(make_docs(rows), "text", "kept").collect()]
    assert set.intersection(*kept)
    assert winnowing.with_fingerprint(odd_docs, "text", "kept").count() == odd_docs.count()
    assert winnowing.with_next(no_docs, {"after": "text"}).count() == 0


def test_next_document_by_descending_id(make_docs, monkeypatch):
    monkeypatch.setattr(winnowing, "BYTES_PER_RANGE", 20)
    ids = [3, 9, 4, 12, 100, 7, -5]
    docs = make_docs([(i, f"text {i}") for i in ids])
    got = {r.doc_id: r.after for r in winnowing.with_next(docs, {"after": "text"}).collect()}
    order = sorted(ids, reverse=True)
    assert got == {i: f"text {j}" for i, j in zip(order, order[1:] + order[:1])}


PAGE = """<html><head><title>t</title><script>var x = "</p>";</script></head><body>
<nav><a href=/a>Home</a></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First  paragraph<br>goes on here.<p>Second <b>one</b>, too.</p>
<aside>Read more</aside></article><div id="comments"><p>Nice text, thank you for it.</p></div>
<form><input name=q>Search</form><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(spark):
    # Pages made up for this test.
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>" * 2000), (5, "<<a <b \"'>x</"), (6, PAGE)]
    got = {r.id: r.text for r in pages.extract_text(
        spark.createDataFrame(rows, "id int, html string")).collect()}
    assert got[1] == got[6] == "A & B\nFirst paragraph goes on here.\nSecond one, too."
    assert got[2] == got[3] == got[4] == ""


@pytest.mark.parametrize("odd", ["<svg class=icon />", "<div><svg><path d=''/></div>", "<button>Menu",
                                 "<div><select><option>One</div>", "<object data=x>"])
def test_unclosed_elements_do_not_hide_the_article(odd):
    # A page made up for this test.
    article = "<article><p>The first sentence of the article.</p></article>"
    page = f"<html><body>{odd}{article}</body></html>"
    assert pages.main_text(page) == "The first sentence of the article."


@pytest.mark.parametrize("before, after", [
    ('<div class="content-sidebar-wrap"><main>', "</main></div>"),
    ('<div class="content no-sidebar">', "</div>"), ('<div class="site has-banner">', "</div>"),
    ('<div class="post category-social-science">', "</div>"),
    ('<article class="post no-comments">', "</article>"), ('<form id="aspnetForm">', "</form>"),
    ('<div id="search-and-menu-layout"><h1>Rain</h1>', "</div>")])
def test_what_wraps_the_article_does_not_hide_it(before, after):
    # A page made up for this test.
    article = "<p>It rained on Monday.</p><p>It rained again on Tuesday, and the river rose.</p>"
    others = ('<nav><a href="/">Home</a></nav><div class="sidebar"><p>Ten tips for you.</p></div>'
              '<div class="comments"><div class="comment-body"><p>Thanks.</p></div></div>')
    text = pages.main_text(f"<html><body>{before}{article}{others}{after}</body></html>")
    assert text.removeprefix("Rain\n") == ("It rained on Monday.\n"
                                           "It rained again on Tuesday, and the river rose.")


def test_long_pages_take_time_in_proportion():
    # A page made up for this test: a table with 50,000 cells beside many links.
    rows = "".join(f"<tr><td>Station {i}</td><td><a href=/{i}>{i}</a></td></tr>" for i in range(25_000))
    start = time.process_time()
    pages.main_text(f"<html><body><nav>{rows[:9000]}</nav><table>{rows}</table></body></html>")
    assert time.process_time() - start < 30


def test_closed_elements_are_left_out_of_their_paragraph():
    page = ("<article><p>One <svg><g><text>no</text></g></svg>sentence <button><div>no</div></button>"
            "goes on.</p></article>")
    assert pages.main_text(page) == "One sentence goes on."


def test_minimum_cut_is_minimal():
    draw = random.Random(4)
    for _ in range(60):
        leans = [draw.randrange(-9, 10) for _ in range(7)]
        edges = [(*draw.sample(range(7), 2), draw.randrange(6)) for _ in range(9)]

        def cost(side):
            return (sum(abs(x) for x, s in zip(leans, side) if (x > 0) != s and x)
                    + sum(w for a, b, w in edges if side[a] != side[b]))

        best = min(cost([bool(i >> k & 1) for k in range(7)]) for i in range(128))
        assert cost(pages.minimum_cut(leans, edges)) == best


@pytest.mark.parametrize("k", [3, 500])
def test_search_matches_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    draw = np.random.default_rng(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(400, 5)).round(1))]
    odd = [(400, None), (402, [1.0, None, 1.0, 1.0, 1.0]), (404, [math.nan] * 5), (406, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.nearest(table, F.col("vec_id") % 50 == 0, k).collect()))
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(np.int64)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:k]
        want += [(q, n, int(i), int(scores[i])) for n, i in enumerate(order, 1)]
    assert got == want
    assert vector_search.nearest(table.where("false"), F.lit(True)).count() == 0


def test_search_is_exact_for_large_components_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 7)
    draw = np.random.default_rng(1)
    whole = 500_000_000 + draw.integers(-50, 50, size=(200, 6))
    table = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole.astype(float))],
                                   "vec_id long, embedding array<double>")
             .withColumns({c: F.lit("x") for c in ("id", "vector", "asks", "length", "rank", "score")}))
    got = sorted(map(tuple, vector_search.nearest(table, F.col("vec_id") % 10 == 0, 5, scale=1.0).collect()))
    want = []
    for q in range(0, 200, 10):
        scores = [sum(int(a) * int(b) for a, b in zip(whole[q], v)) for v in whole]
        order = [i for i in sorted(range(200), key=lambda i: (-scores[i], i)) if i != q][:5]
        want += [(q, n, i, scores[i]) for n, i in enumerate(order, 1)]
    assert got == want


def test_scores_count_words_of_training_documents(odd_docs, no_docs):
    docs = odd_docs.withColumn("learn", F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True)))
    learned, rows = Counter(), []
    for r in docs.collect():
        words = (r.text or "").encode().lower().split() + [None]
        rows.append((r.doc_id, words))
        learned.update(words if r.learn else [])
    total, distinct = sum(learned.values()), len(learned)
    want = sorted((str(i), len(w), sum(learned[x] > 0 for x in w), total, round(sum(
        math.log10((learned[x] + 1) / (total + distinct + 1)) for x in w), 4)) for i, w in rows)
    found = scoring.score_documents(docs, F.col("learn")).collect()
    assert want == sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens,
                           round(r.base_score, 4)) for r in found)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert scoring.score_documents(no_docs, F.lit(True)).count() == 0


def test_words_split_together_as_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.VOCABULARY)
    # Made-up words: cut ones, broken UTF-8, white space of other scripts, the end.
    words = [b"it's", "größe".encode(), b"x" * 200, b"\xff\xfe", "a\u00a0".encode(),
             "\u00a0b".encode(), b"12345", scoring.END, b"last"]
    ids, sizes = scoring.subwords(words, path)
    alone = [scoring._spelling(w, path) for w in words]
    assert sizes.tolist() == [len(x) for x in alone]
    assert ids.tolist() == [i for x in alone for i in x]


def test_class_pairs_cover_every_training_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.VOCABULARY)
    draw = random.Random(6)
    # Made-up texts, one of them long.
    texts = [" ".join(draw.choices(["the", "unbelievable", "größe", "x1"], k=k)) for k in (0, 9, 9000)]
    spelled = [scoring.subwords(scoring._words(t.encode()), path)[0] for t in texts]
    size = scoring._encoding(path).n_vocab + 1
    classes = attention.SubwordClasses(np.bincount(spelled[1], minlength=size))
    want = Counter()
    for ids in spelled:
        of = classes.of[ids].tolist()
        want.update(zip([classes.count, *of], of))
    table = pa.table({"text": [*texts, "held out"], "learn": [True] * 3 + [False], "bundle": [0] * 4})
    got = Counter()
    for r in scoring._count(path, 2, classes)(table).to_pylist():
        if r["bundle"] < 0:
            for key, n in zip(np.frombuffer(r["keys"], np.uint64).astype(int).tolist(),
                              np.frombuffer(r["counts"], np.int64).tolist()):
                if key >= size:
                    got[divmod(key - size, classes.count)] += n
    assert got == want


def test_long_texts_are_sampled_in_part(make_docs):
    """Every part of a long text trains the model."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.VOCABULARY)
    # Made-up long texts; the last has no white space.
    texts = [" ".join(f"w{j}" for j in range(9000))] * 4 + ["語" * 30_000]
    docs = make_docs(list(enumerate(texts)))
    got = {r.subword: r.n for r in docs.select("text").mapInArrow(
        scoring._frequencies(path), "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).collect()}
    want = Counter(i for t in texts for i in scoring.subwords(scoring._words(t.encode()), path)[0].tolist())
    assert got == want
    classes = attention.SubwordClasses(np.array([want[i] for i in range(scoring._encoding(path).n_vocab + 1)]))
    table = pa.table({"text": texts, "learn": [True] * 5, "bundle": [0] * 5})
    observed = np.zeros(attention.AttentionModel.size(classes), np.int64)
    for r in scoring._count(path, 2, classes)(table).to_pylist():
        keys = np.frombuffer(r["keys"], np.int64)
        if r["bundle"] < 0:
            observed[keys[keys < 0]] = np.frombuffer(r["counts"], np.int64)[keys < 0]
    # Each subword of each text shares out one vote over the distances.
    votes = observed[:attention.CONTEXT].sum() / attention.PART
    assert math.isclose(votes, want.total(), rel_tol=1e-4)


def test_words_numbered_together_as_alone():
    # Made-up texts: blank ones, white space at both ends, controls, letters that stay as they are.
    texts = ["", None, " \t\n", " A b\x0bA ", "É\x1cé\x00x\r\n", "one\x85\u00a0two"]
    words, every, lengths = scoring._numbered(pa.array(texts))
    want = [scoring._words((t or "").encode()) for t in texts]
    assert [words[i] for i in every] == [w for text in want for w in text]
    assert lengths.tolist() == [len(text) for text in want]
    assert len(set(words)) == len(words)


def test_attention_equals_plain_sums(monkeypatch):
    monkeypatch.setattr(attention, "PLACES_AT_ONCE", 50)
    draw = np.random.default_rng(3)
    texts = [draw.integers(0, 60, n) for n in (1, 70, 0, 3, 150)]
    classes = attention.SubwordClasses(np.bincount(np.concatenate(texts), minlength=60))
    pairs = draw.integers(0, 9, (classes.count + 1, classes.count))
    model = attention.AttentionModel(classes, pairs)
    model.train(texts)
    want, observed = [], np.zeros((2, attention.CONTEXT + classes.count + 2))
    for text in texts:
        before = [classes.count, *classes.of[text].tolist()]
        ranks = [60, *classes.rank[text].tolist()]
        for i, (of, rank) in enumerate(zip(before[1:], ranks[1:])):
            last = before[max(0, i + 1 - attention.CONTEXT):i + 1][::-1]
            weights = [model.near[-1 - d] * model.telling[c] for d, c in enumerate(last)]
            votes = [w * model.values[of, c] for w, c in zip(weights, last)]
            share = sum(votes) / sum(weights)
            for d, (c, vote, weight) in enumerate(zip(last, votes, weights)):
                for place in (attention.CONTEXT - 1 - d, attention.CONTEXT + c):
                    observed[:, place] += vote / sum(votes), weight / sum(weights)
            within = model.within.reshape(attention.GROUPS, -1)[ranks[i] % attention.GROUPS, rank]
            want.append(math.log10(share) + within)
    joined = np.concatenate(texts), np.array([len(t) for t in texts])
    assert np.allclose(model.log10_probabilities(*joined), want, atol=1e-4)
    got = model.observe(*joined)[:observed.size] / attention.PART
    by_distance, by_class = np.split(observed, [attention.CONTEXT], axis=1)
    assert np.allclose(got, [*by_distance.ravel(), *by_class.ravel()], atol=0.01)


def test_context_tells_rare_subwords_of_a_class_apart():
    counts = np.arange(400, 0, -1)
    classes = attention.SubwordClasses(counts)
    classes.weigh(counts)
    a, b, c, d = 200, 201, 202, 203
    assert len({classes.of[i] for i in (a, b, c, d)}) == 1
    model = attention.AttentionModel(classes, np.ones((classes.count + 1, classes.count)))
    model.train([np.array([a, b] * 20), np.array([c, d] * 20)])

    def after(first):
        pairs = np.array([(first, i) for i in range(400)])
        return 10.0 ** model.log10_probabilities(pairs.ravel(), np.full(400, 2))[1::2]

    assert math.isclose(after(a).sum(), 1, rel_tol=1e-3)
    assert after(a)[b] > 2 * after(a)[d] and after(c)[d] > 2 * after(c)[b]
