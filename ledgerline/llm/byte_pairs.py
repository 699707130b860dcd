"""Byte-level BPE as a finite-state transducer, and its inverse.

Byte-pair merging splits a piece of text into the only tokens of which every two
neighbours, merged on their own, stay apart. So a transducer can read a piece token by
token: its state is the last token, and it moves on by any token that stays apart from
that one. The longest is tried first. A place from which no reading reaches the end is
remembered, so each is read from once. All new pieces of some texts are read together.

Decoding is a state machine too: a state is the start of a character whose other
bytes are still to come, and a token moves it on and completes characters.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, cached_property, lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ledgerline.llm.common import byte_texts, small_batches, without
from ledgerline.llm.scoring import PATTERN, VOCABULARY

#: Pieces and moves between states remembered by a worker; all can be worked out again.
PIECES_KEPT, STATES_KEPT = 3 << 18, 1 << 22
#: So many pieces of texts are held at once, and the new ones among them read together.
PIECES_AT_ONCE = 1 << 17
#: The last few, long pieces are read one by one.
FEW_PIECES = 16
#: Texts are split this many characters at a time, at the next start of white space.
CHARACTERS_AT_ONCE = 1 << 16
TOKENS_AT_ONCE = 1 << 10
#: The split pattern for ASCII texts, which the plain expressions match faster.
ASCII_PIECES = re.compile(r" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]+"
                          r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
REPLACEMENT = "�"


class Transducer(dict):
    """Pieces of text, each with the tokens that byte-pair merging by ``ranks`` gives.

    A piece's token ids are bytes of 32-bit integers. As in any trained vocabulary, a token
    of several bytes must be two others joined, both of lower rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.spellings = {rank: token for token, rank in ranks.items()}
        # The tokens' bytes as a tree: children by node and byte, node 0 is the root.
        children: dict[int, int] = {}
        token_at = [-1]
        #: By token: its length, and the longest other token with which it begins, or -1.
        self.sizes, self.shorter = np.zeros((2, max(ranks.values()) + 1), np.int64)
        for token, rank in sorted(ranks.items()):
            node, shorter = 0, -1
            for byte in token:
                shorter = max(shorter, token_at[node], key=lambda t: self.sizes[t] if t >= 0 else 0)
                node = children.setdefault(node << 8 | byte, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = rank
            self.sizes[rank], self.shorter[rank] = len(token), shorter
        self.token_at, self.branches = np.array(token_at), np.array(sorted(children))
        self.nodes = np.array([children[b] for b in self.branches.tolist()])
        self.left_edge = cache(lambda token: self._edge(token, 0))
        self.right_edge = cache(lambda token: self._edge(token, -1))
        #: Tested pairs of tokens, each at a place that follows from it, with the answer as last bit.
        self.tested = np.full(STATES_KEPT, -1)
        self.apart = lru_cache(STATES_KEPT >> 6)(self._stay_apart)
        self.encode = self.__getitem__

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that merging joins last: each time the first pair of lowest rank."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> tuple[tuple[bytes, int], ...]:
        """What stands at one end of a token while it is merged, and the rank that ends it."""
        part, until = self.spellings[token], len(self.ranks)
        found = [(part, until)]
        while len(part) > 1:
            until, part = self.ranks[part], self._halves(part)[side]
            found.append((part, until))
        return tuple(found)

    def _stay_apart(self, last: int, token: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        It doesn't if parts at their border join before each joins its own token.
        Of two pairs of equal rank the left one joins first.
        """
        for left, left_until in self.right_edge(last):
            for right, right_until in self.left_edge(token):
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def _apart(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The answers of :meth:`_stay_apart` for many pairs; new pairs are tested once."""
        pairs = last << 31 | token
        places = pairs % 0x7FFFFFED % len(self.tested)
        known = self.tested[places]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            different, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = [pair << 1 | self._stay_apart(pair >> 31, pair & 0x7FFFFFFF)
                       for pair in different.tolist()]
            self.tested[places[new[first]]] = answers
            known[new] = np.array(answers)[which]
        return known & 1 == 1

    def _longest(self, data: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The longest token that starts at each place, of which a piece has ``left`` bytes more."""
        found = np.full(len(data), -1)
        at, node, depth = np.flatnonzero(left > 0), 0, 0
        while len(at):
            branch = node << 8 | data[at + depth]
            place = np.minimum(np.searchsorted(self.branches, branch), len(self.branches) - 1)
            real = self.branches[place] == branch
            at, node, depth = at[real], self.nodes[place[real]], depth + 1
            token = self.token_at[node]
            found[at[token >= 0]] = token[token >= 0]
            more = left[at] > depth
            at, node = at[more], node[more]
        return found

    def read(self, pieces: Iterable[str]) -> None:
        """Work out the tokens of all pieces that are not known yet."""
        if len(self) >= PIECES_KEPT:
            self.clear()
        new = list(set(pieces).difference(self))
        spelled = [piece.encode() for piece in new]
        # A place more for each piece, as its end is not the start of the next.
        data = np.frombuffer(b"\0".join([*spelled, b""]), np.uint8).astype(np.int64)
        stops = np.cumsum([len(x) + 1 for x in spelled], dtype=np.int64) - 1
        starts = np.r_[0, stops[:-1] + 1][:len(new)]
        longest = self._longest(data, np.repeat(stops, stops - starts + 1) - np.arange(len(data)))
        # The token that ends at each place, and places from which no reading goes on.
        last, dead = np.full(len(data), -1), np.zeros(len(data), bool)
        at, stop = starts[stops > starts], stops[stops > starts]
        token = longest[at]
        while len(at) > FEW_PIECES:
            end, before = at + self.sizes[token], last[at]
            moves = (token >= 0) & ~dead.take(end, mode="clip")
            tests = np.flatnonzero(moves & (before >= 0))
            moves[tests] = self._apart(before[tests], token[tests])
            last[end[moves]] = token[moves]
            # Others try a shorter token, or go back by one token if there is none.
            back = token < 0
            dead[at[back]] = True
            token = np.where(back, before, token)
            at = np.where(moves, end, np.where(back, at - self.sizes[before], at))
            token = np.where(moves, longest[at], self.shorter[token])
            going = at < stop
            at, stop, token = at[going], stop[going], token[going]
        views = [memoryview(x) for x in (longest, last, dead)]
        for place in zip(at.tolist(), stop.tolist(), token.tolist()):
            self._read_on(*place, *views)
        read = (last >= 0) & ~dead
        ends = np.cumsum(read)[stops] * 4
        tokens = last[read].astype(np.int32).tobytes()
        self.update(zip(new, map(tokens.__getitem__, map(slice, [0, *ends.tolist()], ends.tolist()))))

    def _read_on(self, at: int, stop: int, token: int, longest: memoryview, last: memoryview,
                 dead: memoryview) -> None:
        """Read one piece to its end, by the same moves; for few, long ones this is faster."""
        sizes, shorter, apart = memoryview(self.sizes), memoryview(self.shorter), self.apart
        while at < stop:
            before = last[at]
            if token < 0:
                dead[at] = True
                at, token = at - sizes[before], shorter[before]
            elif dead[at + sizes[token]] or before >= 0 and not apart(before, token):
                token = shorter[token]
            else:
                at += sizes[token]
                last[at], token = token, longest[at]

    def __missing__(self, piece: str) -> bytes:
        self.read([piece])
        return self[piece]


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _transducer(path: str) -> Transducer:
    return Transducer(load_ranks(path))


@cache
def _late_characters(kind: str) -> frozenset[str]:
    r"""Characters that count as ``\p{L}`` or ``\p{N}`` here but not yet in ``tiktoken``.

    The two libraries follow different versions of Unicode.
    """
    here = "".join(regex.findall(kind, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    known = tiktoken.Encoding("kind", pat_str=kind, special_tokens={},
                              mergeable_ranks={bytes((b,)): b for b in range(256)})
    return frozenset(here) - frozenset(bytes(known.encode_ordinary(here)).decode())


@cache
def _patterns() -> tuple[regex.Pattern, re.Pattern, frozenset[str], regex.Pattern]:
    """The split pattern, characters that it takes for another kind, and a slower one for these.

    The second pattern finds characters from the first of these on, which few texts have.
    """
    exact, late = PATTERN, frozenset()
    for kind in (r"\p{L}", r"\p{N}"):
        found = _late_characters(kind)
        if found:
            exact = exact.replace(kind, f"[{kind}--[{''.join(sorted(found))}]]")
            late |= found
    high = re.compile(f"[{min(late, default=chr(0x10FFFF))}-\U0010FFFF]")
    return regex.compile(PATTERN), high, late, regex.compile(exact, regex.V1)


def pieces(text: str) -> Iterator[list[str]]:
    """The matches of the split pattern, a part of the text at a time.

    A match never runs from another character into white space, so parts end there.
    """
    usual, high, late, exact = _patterns()
    space = regex.compile(r"(?<=\S)\s")
    start = 0
    while start < len(text):
        cut = space.search(text, start + CHARACTERS_AT_ONCE)
        stop = cut.start() if cut else len(text)
        part = text[start:stop]
        if part.isascii():
            yield ASCII_PIECES.findall(part)
        else:
            yield (usual if not high.search(part) or late.isdisjoint(part) else exact).findall(part)
        start = stop


def _vocabulary(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, text: str = "text", tokens: str = "tokens",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Add an array of token ids to every row.

    A null or empty text has no tokens; bytes that are not UTF-8 count as the
    replacement character. Strings that look like special tokens are ordinary text. A
    column of ``docs`` named like the output is replaced. ``tokenizer_dir`` defaults to
    the environment's ``TOKENIZER_DIR`` and must exist on every machine.
    """
    path = _vocabulary(tokenizer_dir)
    docs = without(docs, (tokens,))
    at = docs.columns.index(text)
    schema = StructType(docs.schema.fields[:]).add(tokens, ArrayType(IntegerType(), False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _transducer(path)
        for batch in small_batches(batches):
            found, waiting, count = [b""] * batch.num_rows, [], 0
            texts = enumerate(byte_texts(batch.column(at)))
            parts = ((i, part) for i, data in texts
                     for part in pieces((data or b"").decode("utf-8", "replace")))
            for i, part in chain(parts, [(None, [])]):
                waiting.append((i, part))
                count += len(part)
                if count >= PIECES_AT_ONCE or i is None:
                    coder.read(chain.from_iterable(part for _, part in waiting))
                    for row, own in groupby(waiting, itemgetter(0)):
                        if row is not None:
                            found[row] += b"".join([b"".join(map(coder.encode, part)) for _, part in own])
                    waiting, count = [], 0
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], schema.names)

    return docs.mapInArrow(encode, schema)


def _second_bytes(lead: int) -> tuple[int, int, int]:
    """A character's length by its first byte, and the range of its second; length 0: none."""
    if lead < 0x80:
        return 1, 0, 0
    length = 2 if 0xC2 <= lead < 0xE0 else 3 if 0xE0 <= lead < 0xF0 else 4 if 0xF0 <= lead < 0xF5 else 0
    return (length, {0xE0: 0xA0, 0xF0: 0x90}.get(lead, 0x80), {0xED: 0x9F, 0xF4: 0x8F}.get(lead, 0xBF))


def _read(held: bytes, byte: int) -> tuple[str, bytes]:
    """The characters that ``byte`` completes after ``held``, and what is held then."""
    done = ""
    if held:
        _, low, high = _second_bytes(held[0]) if len(held) == 1 else (0, 0x80, 0xBF)
        if low <= byte <= high:
            held += bytes((byte,))
            complete = len(held) == _second_bytes(held[0])[0]
            return (held.decode(), b"") if complete else ("", held)
        done = REPLACEMENT
    length = _second_bytes(byte)[0]
    if length > 1:
        return done, bytes((byte,))
    return done + (chr(byte) if length else REPLACEMENT), b""


class _Held(dict):
    """A state of the decoder: for each token, the characters it completes and the next state."""

    def __init__(self, held: bytes, spellings: dict[int, bytes], states: dict[bytes, _Held]):
        super().__init__()
        self.held, self.spellings, self.states = held, spellings, states
        states[held] = self

    @cached_property
    def whole(self) -> dict[int, str]:
        """Tokens of whole characters only, which lead from the start back to it."""
        texts = {token: spelling.decode("utf-8", "ignore") for token, spelling in self.spellings.items()}
        return {token: text for token, text in texts.items() if text.encode() == self.spellings[token]}

    def __missing__(self, token: int) -> tuple[str, _Held]:
        done, held = [], self.held
        for byte in self.spellings[token]:
            characters, held = _read(held, byte)
            done.append(characters)
        state = self.states.get(held)
        if state is None:
            state = _Held(held, self.spellings, self.states)
        self[token] = "".join(done), state
        return self[token]


@cache
def _decoder(path: str) -> _Held:
    return _Held(b"", _transducer(path).spellings, {})


def characters(blocks: Iterable[Iterable[int]], state: _Held) -> Iterator[str]:
    """Decode a stream of blocks of token ids from a state; yields hold whole characters.

    Bytes that are not UTF-8 become replacement characters, one for each broken start.
    """
    for block in blocks:
        if not state.held:
            try:
                yield "".join(map(state.whole.__getitem__, block))
                continue
            except KeyError:
                pass
        done = []
        for token in block:
            completed, state = state[token]
            done.append(completed)
        yield "".join(done)
    if state.held:
        yield REPLACEMENT


def decode_tokens(docs: DataFrame, tokens: str = "tokens", text: str = "text",
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Add the text of every row's token ids; null ids give an empty text.

    A column of ``docs`` named like the output is replaced. ``tokenizer_dir`` is as in
    :func:`encode_texts`.
    """
    path = _vocabulary(tokenizer_dir)
    docs = without(docs, (text,))
    at = docs.columns.index(tokens)
    schema = StructType(docs.schema.fields[:]).add(text, "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = _decoder(path)
        for batch in small_batches(batches):
            texts = []
            for ids in batch.column(at):
                ids = ids.values if ids.is_valid else pa.array([], pa.int32())
                blocks = (ids[a:a + TOKENS_AT_ONCE].to_pylist()
                          for a in range(0, len(ids), TOKENS_AT_ONCE))
                texts.append("".join(characters(blocks, start)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             schema.names)

    return docs.mapInArrow(decode, schema)
