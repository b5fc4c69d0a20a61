"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded texts form a monoid: a text is cut in halves, each half is encoded on
its own, and neighbours are joined by encoding a window around their boundary
anew.  The window grows until nothing outside it can change:

* A space after another character always begins a piece of the split pattern,
  whatever lies around it, and no token crosses it.  A window from the last such
  place in the left half to the first one in the right half is wide enough.

Halves without such a place (long words, texts without spaces, long white space)
are joined by pieces, and long pieces by tokens:

* A piece of the split pattern is settled when it ends before its half does
  and at least three characters follow its first one (the pattern looks no
  further).  From there on pieces are cut anew until a cut falls on one that
  the right half has too.
* Within one piece, a row of tokens is the encoding of its bytes exactly if
  each two neighbours are the encoding of theirs, so a window is wide enough
  when its outer neighbours agree with it.

The leaves of the tree, texts of up to LEAF_CHARS characters and pieces of a few
bytes, are encoded by tiktoken.

Decoding concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table

# The split pattern that the rank files are used with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKS_AHEAD = 3         # characters from a piece's start that decide between its alternatives

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS, LEAF_BYTES, LEAF_TOKENS = 2048, 24, 65_536
REMEMBERED = 300_000    # encoded pieces, and pairs of tokens, that a worker keeps at hand


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (one base64 token and its rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_cut(text: str, end: int) -> int:
    """The last space before ``end`` that follows another character; -1 if there is none."""
    at = text.rfind(" ", 1, end)
    while at > 0 and text[at - 1].isspace():
        at = text.rfind(" ", 1, at)
    return at


def first_cut(text: str, start: int) -> int:
    """The first space that follows another character from ``start`` on; -1 if there is none."""
    at = text.find(" ", start + 1)
    while at > 0 and text[at - 1].isspace():
        at = text.find(" ", at + 1)
    return at


class Remembered(dict):
    """Results of a function by argument; short arguments are kept, as far as there is room."""

    def __init__(self, work: Callable[[str], tuple[int, ...]]):
        self.work = work

    def __missing__(self, piece: str) -> tuple[int, ...]:
        out = self.work(piece)
        if len(piece) <= LEAF_BYTES and len(self) < REMEMBERED:
            self[piece] = out
        return out


class BytePairs:
    """Encoder and decoder for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.table = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())
        self.split = regex.compile(pattern).findall
        self.pieces = Remembered(self.encode_piece)
        self.neighbours: dict[int, bool] = {}
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def merge(self, data: bytes) -> list[int]:
        """Join neighbouring parts, lowest rank first and leftmost among equals, until no pair is a token."""
        ranks, n = self.ranks, len(data)
        end = list(range(1, n + 1))             # end[i]: where the part that starts at i ends; 0 once it is joined to another
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue                        # one of the two parts has changed since
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < n and (r := ranks.get(data[i:end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(data[before[i]:stop])) is not None:
                heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i:end[i]]])
            i = end[i]
        return out

    def agree(self, a: int, b: int) -> bool:
        """Whether two tokens stay as they are side by side."""
        key = a << 32 | b
        known = self.neighbours.get(key)
        if known is None:
            known = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
            if len(self.neighbours) < REMEMBERED:
                self.neighbours[key] = known
        return known

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring byte strings of one piece."""
        a, b = 0, 0                             # tokens of either side in the window
        middle: list[int] = []
        while True:
            ok_left = a == len(left) or self.agree(left[-1 - a], middle[0] if middle else right[0])
            ok_right = b == len(right) or self.agree(middle[-1] if middle else left[-1], right[b])
            if ok_left and ok_right:
                return left[:len(left) - a] + middle + right[b:]
            a = a if ok_left and middle else min(len(left), 2 * a + 1)
            b = b if ok_right and middle else min(len(right), 2 * b + 1)
            middle = self.merge(b"".join(map(self.tokens.__getitem__, left[len(left) - a:] + right[:b])))

    def encode_bytes(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join_tokens(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if len(data) <= LEAF_BYTES:
            return tuple(self.leaf(piece))
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else tuple(self.encode_bytes(data))

    def join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        """The pieces of two neighbouring texts that are in pieces each."""
        open_ = [left.pop()] if left else []
        behind = len(open_[0]) if open_ else 0
        while left and behind + len(left[-1]) < LOOKS_AHEAD:
            open_.append(left.pop())
            behind += len(open_[-1])
        head = "".join(reversed(open_))
        taken = 4
        while True:
            window = head + "".join(right[:taken])
            cuts, at = {len(head): 0}, len(head)
            for k, piece in enumerate(right[:taken], 1):
                at += len(piece)
                cuts[at] = k
            new, at = self.split(window), 0
            for k, piece in enumerate(new):
                if at in cuts and at > 0 or not head:
                    return left + new[:k] + right[cuts[at]:]
                if taken < len(right) and (at + len(piece) == len(window) or at + LOOKS_AHEAD > len(window)):
                    break                       # what follows the window may change this piece
                at += len(piece)
            else:
                return left + new
            taken *= 2

    def split_text(self, text: str) -> list[str]:
        """The pieces of a whole text, by halves."""
        if len(text) <= LEAF_CHARS:
            return self.split(text)
        half = len(text) // 2
        return self.join_pieces(self.split_text(text[:half]), self.split_text(text[half:]))

    def without(self, tokens: list[int], text: str, end: int) -> None:
        """Take the tokens of ``text`` off one end (-1: the last, 0: the first) of a row of tokens."""
        size, n = len(text.encode()), 0
        while size:
            size -= len(self.tokens[tokens[end - n if end else n]])
            n += 1
        del tokens[len(tokens) - n if end else 0:len(tokens) if end else n]

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.leaf(text)
        half = len(text) // 2
        start, stop = last_cut(text, half), first_cut(text, half)
        if start < 0 or stop < 0:
            return list(chain.from_iterable(map(self.pieces.__getitem__, self.split_text(text))))
        left, right = self.encode(text[:half]), self.encode(text[half:])
        self.without(left, text[start:half], -1)
        self.without(right, text[half:stop], 0)
        return left + self.encode(text[start:stop]) + right

    def decode(self, ids: pa.Array) -> bytes:
        if len(ids) > LEAF_TOKENS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        leaf = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), self.table.take(ids))
        return pc.binary_join(leaf, b"")[0].as_py()


_CODERS: dict[str, BytePairs] = {}      # by worker process, so that later tasks find pieces encoded


def _per_worker(ranks: dict[bytes, int], work: Callable[[BytePairs, pa.Array], pa.Array], returns: str, column: Column) -> Column:
    """Apply ``work`` to a column with one coder for all tasks of a worker."""
    name = hashlib.sha256(b" ".join(b"%d %s" % (r, t.hex().encode()) for t, r in ranks.items())).hexdigest()

    def run(columns):
        coder = _CODERS.get(name) or _CODERS.setdefault(name, BytePairs(ranks))
        for values in columns:
            yield work(coder, values)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()(column)


def _encode(coder: BytePairs, texts: pa.Array) -> pa.Array:
    ids = [pa.array(coder.encode(t.as_py() or ""), pa.int32()) for t in texts]
    edges = pa.array(accumulate(map(len, ids), initial=0), pa.int32())
    return pa.ListArray.from_arrays(edges, pa.chunked_array(ids, pa.int32()).combine_chunks())


def _decode(coder: BytePairs, ids: pa.Array) -> pa.Array:
    return pa.array([coder.decode(x.values) if x.is_valid else None for x in ids], pa.binary())


def encode_column(ranks: dict[bytes, int], text: str | Column) -> Column:
    """Token ids of a text column; a null text counts as empty and has none."""
    return _per_worker(ranks, _encode, "array<int>", F.col(text).cast("string") if isinstance(text, str) else text)


def decode_column(ranks: dict[bytes, int], ids: str | Column) -> Column:
    """The bytes that a column of token ids stands for; null for null."""
    return _per_worker(ranks, _decode, "binary", F.col(ids) if isinstance(ids, str) else ids)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], column: str = "token_ids") -> DataFrame:
    """The documents with all their columns and the token ids of ``text`` in ``column``.

    Special tokens are not recognized: their strings are ordinary text.
    A column that has the name already is replaced.
    """
    return documents.withColumn(column, encode_column(ranks, "text"))


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes). Null and empty texts
    have no tokens and the digests of an empty string.
    """
    ids = encode_documents(documents.select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return ids.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                      F.sha2(decode_column(ranks, "token_ids"), 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of all documents through the multilingual 50k vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(read_text_table(spark, base, "documents"), ranks)
