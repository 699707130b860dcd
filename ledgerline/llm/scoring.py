"""Language-model scores of documents.

Two models score every text. The simple one counts words over all training
documents. The other reads subwords with causal self-attention, which all training
documents train too. A word's probability is the mean of what attention gives its
subwords and of the word's share of the training tokens, so common words need not be
spelled out.

Word counts are too many to send everywhere. Documents are dealt over bundles of
a few megabytes. Each bundle asks the shards of a word table for its own distinct
words, adding its counts, and gets the totals back in the order in which it asked.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.attention import AttentionModel, SubwordClasses
from ledgerline.llm.common import stored

BUNDLE_BYTES = 4 << 20
#: So much text at once is counted by its different words: the more, the fewer are split again.
COUNTED_BYTES = 16 << 20
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer words are cut before they are split into subwords.
WORD_BYTES = 64
#: White space of other scripts, and controls that Python counts as white space.
OTHER_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                         rb"|\xe2\x81\x9f|\xe3\x80\x80")
END = b""  # stands after the last word; no word is empty


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _widths(path: str) -> np.ndarray:
    """Bytes of each subword."""
    encoding = _encoding(path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def _spelling(word: bytes, path: str) -> list[int]:
    """A word's subword ids; the end has an id of its own after all others."""
    encoding = _encoding(path)
    if word == END:
        return [encoding.n_vocab]
    parts = [" " + word[:WORD_BYTES].decode("utf-8", "replace")]
    parts += [word[a:a + WORD_BYTES].decode("utf-8", "replace")
              for a in range(WORD_BYTES, len(word), WORD_BYTES)]
    return [i for part in parts for i in encoding.encode_ordinary(part)]


def subwords(words: Iterable[bytes], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of all words, one word after another, and how many each has.

    Words are split in one call, as a text of words. Those that are cut, are not UTF-8 or
    hold white space of other scripts could merge with their neighbours and are split alone.
    """
    words = list(words)
    widths = np.fromiter(map(len, words), np.int64, len(words))
    alone = (widths > WORD_BYTES) | (widths == 0)
    text = b" ".join([b"", *words])
    spaces = [found.start() for found in OTHER_SPACE.finditer(text)]
    alone[np.searchsorted(np.cumsum(widths + 1), spaces, "right")] = True
    try:
        text.decode()
    except UnicodeDecodeError:
        alone |= [word.decode("utf-8", "ignore").encode() != word for word in words]
    text = b" ".join([b"", *compress(words, ~alone)]).decode()
    ids = _encoding(path).encode_to_numpy(text).astype(np.int64)
    stops = np.cumsum(np.where(alone, 0, widths + 1))
    ends = np.searchsorted(np.cumsum(_widths(path)[ids]), stops, "right")
    sizes = np.diff(ends, prepend=0)
    at = np.flatnonzero(alone)
    if len(at):
        found = [_spelling(words[i], path) for i in at]
        more = np.array([len(f) for f in found])
        ids = np.insert(ids, np.repeat(ends[at], more), np.concatenate(found))
        sizes[at] = more
    return ids, sizes


def _words(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _numbered(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of many texts, all texts as numbers of words, and each text's length.

    They are those of :func:`_words`, numbered in the order in which they first occur.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # White space after the last word makes an empty one follow, which is the end.
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    return (words.dictionary.cast(pa.binary()).to_pylist(), words.indices.to_numpy().astype(np.int64),
            pc.list_value_length(lists).to_numpy().astype(np.int64))


def _frequencies(path: str):
    """How often each subword occurs in some texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_encoding(path).n_vocab + 1, np.int64)
        for texts in (batch.column(0) for batch in batches):
            bundle = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // COUNTED_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(bundle)) + 1), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                words, every, _ = _numbered(texts[a:b])
                ids, sizes = subwords(words, path)
                times = np.repeat(np.bincount(every, minlength=len(words)), sizes)
                totals += np.bincount(ids, times, len(totals)).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["subword", "n"])
    return count


def _spelled(every: np.ndarray, counts: np.ndarray, ids: np.ndarray, sizes: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of word numbers as one row of subword ids, the texts' lengths and the words' starts.

    ``counts`` says how many words each text has, ``ids`` and ``sizes`` are the words'
    subwords and how many each word has.
    """
    size = sizes[every]
    starts = np.cumsum(size) - size
    begins = np.cumsum(sizes) - sizes
    flat = ids[np.repeat(begins[every] - starts, size) + np.arange(size.sum())]
    return flat, np.add.reduceat(size, np.cumsum(counts) - counts), starts


def _keys(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, above the range of subword ids."""
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], np.uint64) | np.uint64(1 << 20)


def _asked(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a bundle asks for its words: by shard, then key."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    return np.lexsort((keys, shard)), shard


def _pairs(every: np.ndarray, ids: np.ndarray, sizes: np.ndarray, times: np.ndarray, end: int,
           classes: SubwordClasses) -> np.ndarray:
    """How often each class follows each other in texts given as word numbers.

    ``ids``, ``sizes`` and ``times`` are the words' subwords, how many each word has and how
    often it occurs. A text ends in word ``end``; the next then follows the start.
    """
    of, ends = classes.of[ids], np.cumsum(sizes)
    last = of[ends - 1]
    last[end] = classes.count
    across = np.r_[classes.count, last[every[:-1]]] * classes.count + of[ends - sizes][every]
    inner = np.ones(len(ids), bool)
    inner[ends - sizes] = False
    at = np.flatnonzero(inner)
    cells = (classes.count + 1) * classes.count
    return (np.bincount(across, minlength=cells)
            + np.bincount(of[at - 1] * classes.count + of[at], np.repeat(times, sizes)[at], cells)
            ).astype(np.int64)


def _count(path: str, shards: int, classes: SubwordClasses):
    """A bundle's distinct words, and what its training documents teach the attention model.

    That is the pairs of classes, numbered after all subwords, and what the model observes,
    numbered back from -1. Half of the texts are observed with the pairs of the other half, so
    that no text is predicted from itself; equal texts are in the same half.
    """
    def count(table: pa.Table) -> pa.Table:
        learned = table.filter(table["learn"])["text"].combine_chunks()
        marks = np.array([crc32(t or b"") for t in learned.cast(pa.binary()).to_pylist()], np.int64)
        order = np.argsort(marks, kind="stable")
        others = table.filter(pc.invert(table["learn"]))["text"].combine_chunks()
        words, every, lengths = _numbered(pa.concat_arrays([learned.take(pa.array(order)), others]))
        middle, stop = np.searchsorted(marks[order], 1 << 31), len(marks)
        halves = [(every[lengths[:a].sum():lengths[:b].sum()], lengths[a:b])
                  for a, b in ((0, middle), (middle, stop))]
        times = [np.bincount(half, minlength=len(words)) for half, _ in halves]
        keys, counts = _keys(words), times[0] + times[1]
        order, shard = _asked(keys, shards)
        totals = np.zeros(0, np.int64)
        if stop:
            ids, sizes = subwords(words, path)
            pairs = [_pairs(half, ids, sizes, n, words.index(END), classes)
                     for (half, _), n in zip(halves, times)]
            observed = np.zeros(AttentionModel.size(classes), np.int64)
            for half, other in zip(halves, reversed(pairs)):
                if len(half[0]):
                    model = AttentionModel(classes, other.reshape(-1, classes.count))
                    observed += model.observe(*_spelled(*half, ids, sizes)[:2])
            totals = np.concatenate([np.zeros(len(classes.rank), np.int64), pairs[0] + pairs[1], observed])
        bundle, rows = table["bundle"][0].as_py(), []
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                rows.append((s, bundle, keys[order[a:b]].tobytes(), counts[order[a:b]].tobytes()))
        present = np.flatnonzero(totals)
        numbers = np.where(present < len(totals) - AttentionModel.size(classes), present,
                           present - len(totals))
        for s in range(min(shards, len(present))):
            own = present % shards == s
            if own.any():
                rows.append((s, -1, numbers[own].tobytes(), totals[present[own]].tobytes()))
        return pa.Table.from_pylist([dict(zip(("shard", "bundle", "keys", "counts"), r))
                                     for r in rows], _REQUEST)
    return count


_REQUEST = pa.schema([("shard", pa.int64()), ("bundle", pa.int64()), ("keys", pa.binary()),
                      ("counts", pa.binary())])
_REPLY = pa.schema([*_REQUEST, ("tokens", pa.int64()), ("distinct", pa.int64())])


def _answer(table: pa.Table) -> pa.Table:
    """Totals for each request of a shard, in its order; the shard's own totals once."""
    rows = table.to_pylist()
    shard, replies = rows[0]["shard"], []
    for subword in (False, True):
        own = [r for r in rows if (r["bundle"] < 0) == subword]
        if not own:
            continue
        keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in own])
        counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in own])
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        if subword:
            replies.append((shard, -1, distinct.tobytes(), totals.tobytes(), 0, 0))
            continue
        ends = np.cumsum([len(r["keys"]) // 8 for r in own])
        for r, part in zip(own, np.split(totals[at], ends[:-1])):
            replies.append((shard, r["bundle"], None, part.tobytes(), 0, 0))
        replies.append((shard, -2, None, None, int(totals.sum()), int((totals > 0).sum())))
    return pa.Table.from_pylist([dict(zip(_REPLY.names, r)) for r in replies], _REPLY)


def _score(path: str, shards: int, tokens: int, distinct: int, model: AttentionModel):
    def score(docs: pa.Table, replies: pa.Table) -> pa.Table:
        words, every, lengths = _numbered(docs["text"].combine_chunks())
        order, _ = _asked(_keys(words), shards)
        counts = np.zeros(len(words), np.int64)
        replies = replies.sort_by("shard")
        counts[order] = np.frombuffer(b"".join(replies["counts"].to_pylist()), np.int64)
        simple = np.log10((counts + 1) / (tokens + distinct + 1))
        with np.errstate(divide="ignore"):
            share = np.log(counts / max(tokens, 1))
        ids, sizes = subwords(words, path)
        stops = np.cumsum(lengths)
        firsts, full = stops - lengths, []
        for a in range(0, len(lengths), 64):
            some = lengths[a:a + 64]
            at = every[firsts[a]:firsts[a] + some.sum()]
            flat, sizes_of_texts, starts = _spelled(at, some, ids, sizes)
            values = model.log10_probabilities(flat, sizes_of_texts)
            spelled = np.add.reduceat(values, starts, dtype=np.float64)
            mixed = np.logaddexp(spelled * np.log(10), share[at]) - np.log(2)
            full.append(np.add.reduceat(mixed, firsts[a:a + 64] - firsts[a]) / np.log(10))
        return pa.table({
            "doc_id": docs["doc_id"], "held_out": pc.invert(docs["learn"]),
            "n_tokens": pa.array(lengths),
            "n_known": pa.array(np.add.reduceat((counts > 0)[every], firsts, dtype=np.int64)),
            "train_tokens": pa.array([tokens] * len(lengths), pa.int64()),
            "base_score": pa.array(np.add.reduceat(simple[every], firsts)),
            "score": pa.array(np.concatenate(full))})
    return score


def score_documents(docs: DataFrame, learn: Column, tokenizer_dir: str | None = None,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every document's words under both models.

    ``learn`` says which rows are training documents. Words are lower-cased (A-Z)
    and end at white space; one end token follows the last. ``n_known`` counts
    tokens that occur in training, ``train_tokens`` all training tokens.
    ``base_score`` is the add-one word model, ``score`` the one with attention. A
    null text is empty and has just the end. Repeated rows give repeated results.

    Both models are trained on the whole of all training documents.
    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR`` and must
    exist on every machine.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    shards = 1 + (size or 0) // BUNDLE_BYTES
    rows = rows.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))

    frequencies = np.zeros(_encoding(path).n_vocab + 1, np.int64)
    for subword, n in (rows.where("learn").select("text").mapInArrow(_frequencies(path), "subword long, n long")
                       .groupBy("subword").agg(F.sum("n")).collect()):
        frequencies[subword] = n
    classes = SubwordClasses(frequencies)

    asked = rows.groupBy("bundle").applyInArrow(
        _count(path, shards, classes), "shard long, bundle long, keys binary, counts binary")
    replies = stored(asked.groupBy("shard").applyInArrow(
        _answer, "shard long, bundle long, keys binary, counts binary, tokens long, distinct long"),
        "word-counts")
    tokens, distinct = replies.where("bundle = -2").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    pairs = (classes.count + 1) * classes.count
    learned = np.zeros(len(frequencies) + pairs + AttentionModel.size(classes), np.int64)
    for row in replies.where("bundle = -1").select("keys", "counts").toLocalIterator():
        learned[np.frombuffer(row["keys"], np.int64)] = np.frombuffer(row["counts"], np.int64)
    _, pairs, observed = np.split(learned, np.cumsum([len(frequencies), pairs]))
    model = AttentionModel(classes, pairs.reshape(-1, classes.count))
    model.learn(observed)
    return (rows.groupBy("bundle").cogroup(replies.where("bundle >= 0").groupBy("bundle"))
            .applyInArrow(_score(path, shards, tokens, distinct, model),
                          "doc_id long, held_out boolean, n_tokens long, n_known long, "
                          "train_tokens long, base_score double, score double"))
