"""Subword coding, vector codes and rearranged texts against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import regex
import tiktoken

from ledgerline.llm import byte_pairs, fill_in_middle, frames, queries, vector_codes
from ledgerline.llm.scoring import PATTERN, VOCABULARY

VECTORS = "vec_id long, embedding array<float>, label int, code int, Error string"


def _tokenizer():
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _odd_texts():
    """Made-up texts: runs, mixed scripts, new letters and pieces far longer than a token."""
    draw = random.Random(2)
    anything = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(map(chr, draw.choices(anything, k=30))) for _ in range(300)]
    texts += ["".join(draw.choices(" \n\tab'sé日1.-", k=60)) for _ in range(300)]
    texts += ["a" * 5000, " " * 3000 + "x", "日本" * 2000, "ACGT" * 9000, "it's <|endoftext|>   \x85 ñ"]
    return texts


def test_tokens_equal_plain_merging(make_docs, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHARACTERS_AT_ONCE", 7)
    monkeypatch.setattr(byte_pairs, "STATES_KEPT", 50)
    plain = _tokenizer()
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coder = byte_pairs.Transducer(byte_pairs.load_ranks(path))
    for text in _odd_texts():
        got = b"".join(coder.encode(p) for part in byte_pairs.pieces(text) for p in part)
        assert memoryview(got).cast("i").tolist() == plain.encode_ordinary(text)
    coded = byte_pairs.encode_texts(odd_docs)
    for row in coded.collect():
        assert row.tokens == plain.encode_ordinary(row.text or "")
    back = byte_pairs.decode_tokens(coded.withColumnRenamed("text", "before"))
    assert all(r.text == (r.before or "") for r in back.collect())
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(no_docs)).count() == 0


def test_ascii_texts_split_by_the_same_pattern():
    draw = random.Random(8)
    # Made-up texts: all ASCII characters, and many contractions and runs of white space.
    texts = ["".join(map(chr, draw.choices(range(128), k=40))) for _ in range(3000)]
    texts += ["".join(draw.choices(["'", "s", "re", "ll", "T", " ", "  ", "\n", "\x1c", "7", "."], k=30))
              for _ in range(3000)]
    kinds = regex.compile(PATTERN)
    assert all([p for part in byte_pairs.pieces(t) for p in part] == kinds.findall(t) for t in texts)


def test_new_pieces_are_read_together(monkeypatch):
    monkeypatch.setattr(byte_pairs, "FEW_PIECES", 1)
    plain, draw = _tokenizer(), random.Random(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coder = byte_pairs.Transducer(byte_pairs.load_ranks(path))
    # Made-up words, most of them in no language; the first is one character of three bytes.
    words = ["語", *("".join(draw.choices("aehinorstéß", k=draw.randrange(1, 30))) for _ in range(5000))]
    coder.read(words)
    assert set(coder) == set(words)
    assert all(memoryview(coder[w]).cast("i").tolist() == plain.encode_ordinary(w) for w in words)


def test_any_tokens_decode_like_their_joined_bytes():
    plain, draw = _tokenizer(), random.Random(4)
    start = byte_pairs._decoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    broken = [i for i in range(plain.n_vocab)
              if not plain.decode_single_token_bytes(i).decode("utf-8", "ignore")]
    for _ in range(3000):
        ids = draw.choices(broken, k=6) + draw.choices(range(plain.n_vocab), k=2)
        draw.shuffle(ids)
        assert "".join(byte_pairs.characters([ids[:3], ids[3:]], start)) == plain.decode(ids)


def _plain_codes(rows, parts, entries, rounds):
    rows = sorted([(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows],
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for c in cut:
                members.setdefault(nearest(c[p], book)[1], []).append(c[p])
            for i, own in members.items():
                book[i] = tuple(sum(x) // len(own) for x in zip(*own))
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return Counter((i, "".join(f"{e:02x}" for _, e in f), error, by_label[label],
                    hashlib.sha256(numbers.encode()).hexdigest())
                   for (i, _, label), f, error in zip(rows, found, errors))


def test_vector_codes_match_plain_version(spark):
    draw = random.Random(7)
    rows = [(i, [draw.choice([-1.5, -0.3, 0.0, 0.004, 0.7]) for _ in range(8)], draw.choice([1, 2, None]))
            for i in range(60)]
    rows += [rows[3], rows[3], (None, rows[5][1], 2), (200, [3e5] * 8, None)]
    odd = [(300, None, 1), (301, [], 1), (302, [1.0] * 7 + [None], 1), (303, [math.nan] * 8, 1),
           (304, [math.inf] * 8, 1), (305, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows + odd], VECTORS).repartition(3)
    got = vector_codes.compress_vectors(table, parts=4, entries=9)
    assert Counter((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256)
                   for r in got.collect()) == _plain_codes(rows, 4, 9, 2)
    few = table.where("vec_id < 3")
    assert {r.error for r in vector_codes.compress_vectors(few, parts=4).collect()} == {0}
    assert vector_codes.compress_vectors(table.where("vec_id >= 300 AND vec_id < 305")).count() == 0


def test_frames_copy_find_and_digest_like_strings(monkeypatch):
    monkeypatch.setattr(frames, "FRAME_CHARACTERS", 5)
    draw = random.Random(6)
    for _ in range(300):
        text = "".join(draw.choices("aé日<S>", k=draw.randrange(40)))
        stored = frames.Frames().write(text)
        start, stop = sorted(draw.choices(range(len(text) + 1), k=2))
        part = frames.Frames().write("x").copy(stored, start, stop)
        assert b"".join(part.read()).decode() == "x" + text[start:stop]
        assert len(part) == 1 + stop - start
        assert stored.find("<S>", start) == text.find("<S>", start)
        assert stored.sha256() == hashlib.sha256(text.encode()).hexdigest()


def _plain_arrangement(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, suffix + prefix + middle
    return "psm", a, b - a, prefix + suffix + middle


def test_arranged_texts_match_plain_version(make_docs, odd_docs, no_docs, monkeypatch):
    draw = random.Random(8)
    docs = make_docs([(i, "".join(draw.choices("ab é日<>PSM", k=draw.randrange(60))))
                      for i in range(200)]).union(odd_docs)
    out = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs.withColumn("before", docs.text)))
    kinds = set()
    for r in out.collect():
        form, prefix, middle, want = _plain_arrangement(r.doc_id, r.before or "")
        got = b"".join(frames.Frames(*r.output).read()).decode()
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, got) == (
            len(r.before or ""), form, prefix, middle, want)
        assert b"".join(frames.Frames(*r.restored).read()).decode() == (r.before or "")
        kinds.add(form)
    assert kinds == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0


def test_corpus_queries_return_a_row_for_each_row(spark, sf_dir):
    docs = queries.middles_to_fill(spark, sf_dir)
    same = queries.token_round_trip(spark, sf_dir).join(docs, "doc_id").where(
        "restored_sha256 = decoded_sha256").count()
    assert same == docs.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
