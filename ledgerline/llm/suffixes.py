"""Removal of passages that an earlier document already has.

A byte goes if some string of ``length`` bytes that covers it also starts in a
document with a smaller id. Equal strings must meet, without sending every text
everywhere:

1. Each window of ``length`` bytes is keyed by the smallest hash of the short
   strings in it. Neighbouring windows mostly share a key, so a text is a few runs
   of windows, and equal windows always have equal keys. Only keys are
   exchanged, to find those that occur in several documents.
2. The text under such runs goes to the shard of its key. The shard orders all
   suffixes (a Burrows-Wheeler transform of its strings) and extends intervals
   backwards, breadth first: strings that part after n bytes bound those that
   part after n + 1. Extension stops at ``length``; suffixes that no boundary
   parts by then begin with the same window, whose smallest document id decides.
3. The removed spans return to the documents.

A string held by many documents of one group is sent once, by the document with
the smallest id; the others in that group lose it anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.common import byte_texts, release, stored, unused, without

GROUP_BYTES = 4 << 20
PIECE_BYTES = 1 << 18
TASK_BYTES = 32 << 20
LAST_ID = 2**63 - 1
OUTPUTS = ("kept", "n_bytes", "n_removed", "n_spans")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    return x


def window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the smallest hash of the short strings in it."""
    short = max(1, length * 2 // 5)
    hashes, width = _mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while width < short:
        shift = min(width, short - width)
        hashes = _mixed(hashes[:-shift] * np.uint64(0xD6E8FEB86659FD93) + hashes[shift:])
        width += shift
    width, wanted = 1, length - short + 1
    while width < wanted:
        shift = min(width, wanted - width)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        width += shift
    return hashes


def window_runs(pieces: list[bytes], length: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: piece, first byte, windows, key."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < length:
        return (*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    keys = window_keys(data, length)
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)[:len(keys)]
    inside = ends[piece] - np.arange(len(keys)) >= length
    new = inside.copy()
    new[1:] &= (keys[1:] != keys[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return (*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    windows = np.add.reduceat(inside, first, dtype=np.int64)
    piece = piece[first]
    return piece, first - (ends - sizes)[piece], windows, keys[first]


def _all_runs(texts: Iterator[bytes | None], length: int):
    """Runs of many texts as ``text number, first byte, windows, key``, a few pieces at a time."""
    held: list[tuple[int, int, bytes]] = []
    total = 0

    def settle():
        piece, start, windows, keys = window_runs([h[2] for h in held], length)
        number, offset = (np.array([h[i] for h in held], np.int64) for i in (0, 1))
        return number[piece], start + offset[piece], windows, keys

    for number, text in enumerate(texts):
        text = text or b""
        for start in range(0, max(0, len(text) - length + 1), PIECE_BYTES):
            # A window belongs to the piece in which it starts.
            held.append((number, start, text[start:start + PIECE_BYTES + length - 1]))
            total += len(held[-1][2])
            if total >= PIECE_BYTES:
                yield settle()
                held, total = [], 0
    if held:
        yield settle()


def _routes(keys: np.ndarray, rows: np.ndarray, groups: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key's shard, what else tells it apart there, and a mark for key and row."""
    rest = (keys // np.uint64(groups)).astype(np.uint32)
    mark = _mixed((rest.astype(np.uint64) << np.uint64(32)) | rows.astype(np.uint64))
    return (keys % np.uint64(groups)).astype(np.int64), rest, (mark >> np.uint64(32)).astype(
        np.uint32)


def _split(order_by: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """For each value of ``order_by``: the value and its part of each column."""
    order = np.argsort(order_by, kind="stable")
    values = order_by[order]
    columns = [c[order] for c in columns]
    cuts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else []
    for a, b in zip(cuts, [*cuts[1:], len(values)]):
        yield int(values[a]), *(c[a:b] for c in columns)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                      schema=schema)


SENT = pa.schema([("shard", pa.int64()), ("keys", pa.binary()), ("rows", pa.binary()),
                  ("known", pa.binary())])
MARKED = pa.schema([("bundle", pa.int64()), ("marks", pa.binary())])


def _send_keys(length: int, groups: int):
    """Per task: each key once for the shards; other documents with it need no answer."""
    def settle(rows: list, keys: list) -> pa.RecordBatch:
        row, key = np.concatenate(rows), np.concatenate(keys)
        order = np.lexsort((row, key))
        row, key = row[order], key[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])]
        row, key = row[new], key[new]
        first = np.r_[True, key[1:] != key[:-1]]
        known = np.r_[~first[1:], False]  # the next entry has the same key
        shard, rest, mark = _routes(key, row, groups)
        out = [(s, k.tobytes(), r.tobytes(), x.tobytes()) for s, k, r, x in
               _split(shard[first], rest[first], row[first], known[first])]
        out += [(-1 - g, m.tobytes(), None, None) for g, m in
                _split((row[~first] % groups).astype(np.int64), mark[~first])]
        return _batch(out, SENT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, keys, seen = [], [], 0
        for batch in batches:
            row = batch.column(0).to_numpy().astype(np.uint32)
            for number, _, windows, key in _all_runs(byte_texts(batch.column(1)), length):
                rows.append(row[number])
                keys.append(key)
                seen += int(windows.sum())
                if seen >= TASK_BYTES:
                    yield settle(rows, keys)
                    rows, keys, seen = [], [], 0
        if rows:
            yield settle(rows, keys)
    return send


def _mark_shared(groups: int):
    """Marks for the keys that several tasks sent, or one task saw in several documents."""
    def mark(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            return pa.Table.from_arrays([pa.array([-1 - shard] * len(table), pa.int64()),
                                         table["keys"]], schema=MARKED)
        rest, row = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32)
                     for c in ("keys", "rows"))
        known = np.frombuffer(b"".join(table["known"].to_pylist()), bool)
        order = np.argsort(rest, kind="stable")
        rest, row, known = rest[order], row[order], known[order]
        same = rest[1:] == rest[:-1]
        shared = known | np.r_[same, False] | np.r_[False, same]
        rest, row = rest[shared], row[shared]
        mark = _routes(rest.astype(np.uint64) * np.uint64(groups), row, groups)[2]
        return pa.Table.from_batches([_batch(
            [(g, m.tobytes()) for g, m in _split((row % groups).astype(np.int64), mark)], MARKED)])
    return mark


STRINGS = pa.schema([("shard", pa.int64()), ("bundle", pa.int64()), ("text", pa.binary()),
                     ("ends", pa.binary()), ("docs", pa.binary()), ("rows", pa.binary()),
                     ("starts", pa.binary())])
SPANS = pa.schema([("bundle", pa.int64()), ("rows", pa.binary()), ("starts", pa.binary()),
                   ("ends", pa.binary())])


def _merged(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching spans of each row."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    if not len(rows):
        return rows, starts, ends
    change = np.r_[True, rows[1:] != rows[:-1]]
    # Lift each row's positions above those of the rows before it.
    lift = np.cumsum(change) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + lift)
    new = np.r_[True, (starts + lift)[1:] > reach[:-1]]
    last = np.r_[np.flatnonzero(new)[1:], len(rows)] - 1
    return rows[new], starts[new], (reach - lift)[last]


def _send_strings(length: int, groups: int):
    """The strings under marked runs, each from the smallest document that has it here."""
    def send(docs: pa.Table, marks: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        wanted = np.unique(np.frombuffer(b"".join(marks["marks"].to_pylist()), np.uint32))
        texts = [t or b"" for t in docs["text"].cast(pa.binary()).to_pylist()]
        ids = docs["doc_id"].fill_null(LAST_ID).to_numpy()
        row = docs["row"].to_numpy()
        held: dict[bytes, list[tuple[int, int, int]]] = {}
        for number, start, windows, keys in _all_runs(iter(texts), length) if len(wanted) else ():
            shard, _, mark = _routes(keys, row[number].astype(np.uint32), groups)
            at = np.searchsorted(wanted, mark)
            hit = wanted[np.minimum(at, len(wanted) - 1)] == mark
            for n, a, w, s in zip(*(x[hit].tolist() for x in (number, start, windows, shard))):
                held.setdefault(texts[n][a:a + w + length - 1], []).append((n, a, s))
        gone, sent = [], {}
        for string, places in held.items():
            smallest = min(ids[n] for n, _, _ in places)
            for n, a, s in places:
                if ids[n] > smallest:
                    gone.append((row[n], a, a + len(string)))
                else:
                    sent.setdefault(s, []).append((string, ids[n], row[n], a))
        bundle = int(np.uint32(row[0] & 0xFFFFFFFF) % groups) if len(row) else 0
        out = []
        for s, strings in sent.items():
            string, doc, own, start = zip(*strings)
            out.append((s, bundle, b"".join(string), np.cumsum([len(x) for x in string]).tobytes(),
                        *(np.array(x, np.int64).tobytes() for x in (doc, own, start))))
        if gone:
            own, start, end = _merged(*np.array(gone, np.int64).T)
            out.append((-1 - bundle, bundle, None, end.tobytes(), None, own.tobytes(),
                        start.tobytes()))
        return pa.Table.from_batches([_batch(out, STRINGS)])
    return send


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order and each one's rank. A 0 ends a string; equal strings keep their order.

    The first eight bytes are sorted as one number; then what is still tied is
    sorted by the rank of the suffix that follows, twice as far each time.
    """
    key, whole, width = codes.astype(np.uint64), codes != 0, 1
    while width < 8:
        after = np.zeros_like(key)
        after[:-width] = key[width:]
        key = (key << np.uint64(8 * width)) | np.where(whole, after, np.uint64(0))
        whole[:-width] &= whole[width:]
        whole[-width:] = False
        width *= 2
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.r_[True, key[1:] != key[:-1]] | ~whole[order]
    slots = np.arange(len(codes))
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    tied = ~(new & np.r_[new[1:], True])
    while tied.any():
        slots = slots[tied]
        suffix = order[slots]
        key = (rank[suffix] << 32) | rank[suffix + width]
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[slots] = suffix
        new = np.r_[True, key[1:] != key[:-1]]
        rank[suffix] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~(new & np.r_[new[1:], True])
        width *= 2
    return order, rank


def common_windows(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and a number for each that it shares with those that
    begin with the same ``length`` bytes.

    Interval boundaries are found by increasing common prefix. Two neighbours
    with the same first byte c part after n + 1 bytes if the suffixes that follow
    that c part after n. Level n is done for all intervals before level n + 1.
    """
    order, rank = suffix_order(codes)
    first = codes[order]
    apart = np.r_[True, (first[1:] != first[:-1]) | (first[1:] == 0)]
    open_at = np.flatnonzero(~apart)
    low, high = rank[order[open_at - 1] + 1], rank[order[open_at] + 1]
    for _ in range(1, length):
        bounds = np.cumsum(apart, dtype=np.int32)
        part = bounds[high] > bounds[low]
        if not part.any():
            break
        apart[open_at[part]] = True
        open_at, low, high = open_at[~part], low[~part], high[~part]
    return order, np.cumsum(apart) - 1


def _find_repeats(length: int, groups: int):
    """Spans of a shard's strings that a smaller document has too."""
    def find(table: pa.Table) -> pa.Table:
        if table["shard"][0].as_py() < 0:
            return table.select(SPANS.names)
        number: dict[bytes, int] = {}
        which, parts = [], []
        for bundle, text, ends, *others in zip(*(table[c].to_pylist() for c in STRINGS.names[1:])):
            ends = np.frombuffer(ends, np.int64).tolist()
            which += [number.setdefault(text[a:b], len(number)) for a, b in zip([0, *ends], ends)]
            parts.append((np.full(len(ends), bundle), *(np.frombuffer(x, np.int64) for x in others)))
        bundle, doc, row, start = (np.concatenate(x) for x in zip(*parts))
        which = np.array(which)
        sizes = np.fromiter(map(len, number), np.int64, len(number))
        # UTF-8 has no byte FF; adding one to every byte makes the end marks 0.
        codes = np.frombuffer(b"\xff".join(number) + b"\xff", np.uint8) + np.uint8(1)
        owner = np.full(len(number), LAST_ID)
        np.minimum.at(owner, which, doc)
        order, group = common_windows(codes, length)
        begins = np.cumsum(sizes + 1) - sizes - 1
        string = np.repeat(np.arange(len(sizes)), sizes + 1)
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        smallest = np.empty(len(codes), np.int64)
        smallest[order] = np.minimum.reduceat(owner[string[order]], cuts)[group]
        windows = (sizes - length + 1)[which]
        entry = np.repeat(np.arange(len(which)), windows)
        step = np.arange(len(entry)) - np.repeat(np.cumsum(windows) - windows, windows)
        gone = smallest[begins[which[entry]] + step] < doc[entry]
        entry, step = entry[gone], step[gone]
        at = start[entry] + step
        out = []
        for g, r, a in _split(bundle[entry], row[entry], at):
            out.append((g, *(x.tobytes() for x in _merged(r, a, a + length))))
        return pa.Table.from_batches([_batch(out, SPANS)])
    return find


def _cut(out_schema: pa.Schema, text: str, row_name: str):
    """Remove the spans of each row; add the outputs."""
    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b"".join(spans[c].to_pylist()), np.int64)
                 for c in ("rows", "starts", "ends")]
        rows, starts, ends = _merged(*parts)
        kept, sizes, removed, counts = [], [], [], []
        for row, value in zip(docs[row_name].to_pylist(), docs[text].cast(pa.binary()).to_pylist()):
            value = value or b""
            a, b = np.searchsorted(rows, row), np.searchsorted(rows, row, "right")
            cuts = list(zip(starts[a:b].tolist(), ends[a:b].tolist()))
            kept.append(b"".join(value[i:j] for i, j in zip([0, *(c[1] for c in cuts)],
                                                          [*(c[0] for c in cuts), len(value)])))
            sizes.append(len(value))
            removed.append(len(value) - len(kept[-1]))
            counts.append(len(cuts))
        added = [kept, sizes, removed, counts]
        columns = [docs[c] for c in out_schema.names[:-4]]
        return pa.Table.from_arrays(
            [*columns, *(pa.array(x, f.type) for x, f in zip(added, list(out_schema)[-4:]))],
            schema=pa.schema([*(docs.schema.field(c) for c in out_schema.names[:-4]),
                              *list(out_schema)[-4:]]))
    return cut


def remove_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is the text's UTF-8 without the bytes covered by a ``length``-byte
    string that starts in a document with a smaller id; overlaps count, and
    strings are judged on the input. ``n_spans`` counts the maximal removed runs.
    A null text is empty. A null id comes after all others. Rows with the same
    id never remove each other's text. Columns named like the outputs are replaced.
    """
    docs = without(docs, OUTPUTS)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    # 32 bits tell a group's rows and strings apart; equal rows may be one.
    row = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(row.alias("row"), F.col(text).alias("text"),
                       F.col(doc_id).cast("long").alias("doc_id"))
    bundle = F.pmod(F.col("row").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(groups))

    sent = rows.select("row", "text").mapInArrow(
        _send_keys(length, groups), "shard long, keys binary, rows binary, known binary")
    marks = stored(sent.groupBy("shard").applyInArrow(_mark_shared(groups),
                                                      "bundle long, marks binary"), "repeats")
    strings = (rows.groupBy(bundle.alias("bundle")).cogroup(marks.groupBy("bundle"))
               .applyInArrow(_send_strings(length, groups),
                             "shard long, bundle long, text binary, ends binary, docs binary, "
                             "rows binary, starts binary"))
    spans = stored(strings.groupBy("shard").applyInArrow(
        _find_repeats(length, groups), "bundle long, rows binary, starts binary, ends binary"),
        "repeats")
    release(spans)
    added = pa.schema([*((c, pa.null()) for c in docs.columns), ("kept", pa.binary()),
                       *((c, pa.int64()) for c in OUTPUTS[1:])])
    schema = StructType(docs.schema.fields[:]).add("kept", "binary")
    for name in OUTPUTS[1:]:
        schema = schema.add(name, "long")
    name = unused(docs, "row")
    own = F.pmod(row.bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(groups))
    return (docs.withColumn(name, row).groupBy(own.alias(unused(docs, "bundle")))
            .cogroup(spans.groupBy("bundle")).applyInArrow(_cut(added, text, name), schema))
