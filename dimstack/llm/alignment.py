"""Align the tokens of two tokenizers over the same bytes.

Both token sequences are reduced to the byte offsets where tokens end.  Where
the tokenizers agree, equal offsets stand at a constant shift between the two
arrays: such stretches are skipped by comparing ever longer slices.  Only
groups where they differ are walked token by token, after which the shift is
updated.  Tokens whose bytes overlap are linked, and links are counted over
the corpus.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.blocks import encoded_blocks, sliced
from dimstack.llm.packing import byte_bpe


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two sequences that end at the same offset.

    Returns the places of the linked tokens on either side, and on each side
    whether a token ends a group, that is, ends where one of the other side does.
    """
    # A different mark after the last offset stops every comparison there.
    a, b = array("I", ends_a.astype(np.uint32).tobytes() + b"\xff" * 4), array("I", ends_b.astype(np.uint32).tobytes() + b"\xfe" * 4)
    raw_a, raw_b, size = a.tobytes(), b.tobytes(), 4 * len(ends_a)
    starts, shifts, lengths = [], [], []  # stretches where one token faces one token
    left, right, inner_a, inner_b = [], [], [], []
    i = shift = 0  # in bytes: an offset has four
    while True:
        start, j, step = i, i + shift, 4
        while raw_a[i : i + step] == raw_b[j : j + step]:
            i += step
            j += step
            step += step
        while step > 4:
            step //= 2
            if raw_a[i : i + step] == raw_b[j : j + step]:
                i += step
                j += step
        if i > start:
            starts.append(start)
            shifts.append(shift)
            lengths.append(i - start)
        if i == size:
            break
        at_a, at_b = i // 4, j // 4
        end_a, end_b = a[at_a], b[at_b]
        while end_a != end_b:
            left.append(at_a)
            right.append(at_b)
            if end_a < end_b:
                inner_a.append(at_a)
                at_a += 1
                end_a = a[at_a]
            else:
                inner_b.append(at_b)
                at_b += 1
                end_b = b[at_b]
        left.append(at_a)
        right.append(at_b)
        i, shift = 4 * at_a + 4, 4 * (at_b - at_a)
    starts, shifts, lengths = (np.array(x, np.int64) // 4 for x in (starts, shifts, lengths))
    before = np.cumsum(lengths) - lengths
    plain = np.arange(lengths.sum()) + np.repeat(starts - before, lengths)
    last_a, last_b = np.ones(len(ends_a), bool), np.ones(len(ends_b), bool)
    last_a[inner_a], last_b[inner_b] = False, False
    links_a = np.concatenate([plain, np.array(left, np.int64)])
    links_b = np.concatenate([plain + np.repeat(shifts, lengths), np.array(right, np.int64)])
    return links_a, links_b, last_a, last_b


class Vocabulary:
    """Byte lengths and decimal names of token ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.digits = np.array([str(i) for i in range(len(tokens))], "S").view(np.uint8).reshape(len(tokens), -1)


class Tokenizers:
    """A byte-level BPE (a) and a SentencePiece model (b), applied to a text after a space."""

    def __init__(self, path_a: str, path_b: str, room: int = 40_000_000):
        import sentencepiece

        self.encode_a = byte_bpe(path_a)
        self.encode_b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.a = Vocabulary(self.encode_a.tokens())
        pieces = [self.encode_b.id_to_piece(i) for i in range(len(self.encode_b))]
        self.b = Vocabulary(
            [
                bytes([int(p[3:-1], 16)]) if self.encode_b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(pieces)
            ]
        )
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path_b} has pieces that join words")
        self.known: dict[str, bytes | None] = {}
        self.held, self.room = 0, room

    def learn(self, words: set[str]) -> None:
        """Encode new words with the SentencePiece model; ``None`` if that changes their bytes."""
        if self.held > self.room:
            self.known.clear()
            self.held = 0
        new = list(words - self.known.keys())
        self.held += sum(map(len, new)) + 100 * len(new)
        for word, ids in zip(new, self.encode_b.encode(new, num_threads=1), strict=True):
            kept = b"".join([self.b.tokens[i] for i in ids]) == b" " + word.encode()
            self.known[word] = array("I", ids).tobytes() if kept else None

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes] | None]:
        """The ids on both sides, four bytes each, or ``None`` unless both keep the bytes of a text.

        The byte-level side always does.  The other side never joins words
        across a single space, so each of its words is encoded once.
        """
        whole = [not t or "  " in t or t[0] == " " or t[-1] == " " for t in texts]
        split = [([t] if t else []) if w else t.split(" ") for t, w in zip(texts, whole, strict=True)]
        self.learn(set().union(*split))
        out = []
        for text, words in zip(texts, split, strict=True):
            ids = [self.known[w] for w in words]
            kept = ids and None not in ids
            out.append((self.encode_a.ids(" " + text, special=False).tobytes(), b"".join(ids)) if kept else None)
        return out


@lru_cache(maxsize=2)
def tokenizers(path_a: str, path_b: str) -> Tokenizers:
    return Tokenizers(path_a, path_b)


def _written(
    a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, at_once: int = 1 << 20
) -> Iterator[np.ndarray]:
    """All groups as ``a1,a2|b1;``, in parts of about ``at_once`` tokens."""
    ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    width = max(a.digits.shape[1], b.digits.shape[1]) + 1
    start = start_a = start_b = 0
    while start < len(ends_a):
        end = max(start + 1, int(np.searchsorted(ends_a + ends_b, start_a + start_b + at_once)))
        end_a, end_b = ends_a[end - 1], ends_b[end - 1]
        stops_a, stops_b = last_a[start_a:end_a], last_b[start_b:end_b]
        group_a, group_b = np.cumsum(stops_a) - stops_a, np.cumsum(stops_b) - stops_b
        # Before a token stand those of its own side and the other side's earlier groups (for b: also the same group).
        place_a = np.arange(end_a - start_a) + np.concatenate([[0], ends_b[start:end] - start_b])[group_a]
        place_b = np.arange(end_b - start_b) + (ends_a[start:end] - start_a)[group_b]
        out = np.zeros((len(place_a) + len(place_b), width), np.uint8)
        for side, ids, place, stops, mark in (
            (a, ids_a[start_a:end_a], place_a, stops_a, b"|"), (b, ids_b[start_b:end_b], place_b, stops_b, b";")
        ):
            out[place, : side.digits.shape[1]] = side.digits[ids]
            out[place, -1] = np.where(stops, mark[0], b","[0])
        yield out[out > 0]
        start, start_a, start_b = end, end_a, end_b


def group_hashes(parts: Iterator[np.ndarray], groups: list[int]) -> list[str]:
    """SHA-256 of each document's groups, without the last semicolon; ``groups`` holds their numbers."""
    out, digest, left = [], hashlib.sha256(), iter(groups)
    missing, held = next(left, 0), b""
    for part in parts:
        stops = np.flatnonzero(part == b";"[0]) + 1
        start = first = 0
        while missing and first + missing <= len(stops):
            end = int(stops[first + missing - 1])
            if end - 1 > start:
                digest.update(held)
            digest.update(part[start : end - 1].tobytes())
            out.append(digest.hexdigest())
            digest, held, start, first = hashlib.sha256(), b"", end, first + missing
            missing = next(left, 0)
        if start < len(part):
            digest.update(held + part[start:-1].tobytes())
            held, missing = part[-1:].tobytes(), missing - (len(stops) - first)
    return out


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers cover every whole text.

    Per document: tokens on both sides (``n_a``, ``n_b``), groups between
    shared token ends, links between overlapping tokens, the links whose pair
    of ids is the most linked one of its id on side b over the corpus
    (``n_best``, ties included), the sum of the corpus-wide numbers of its
    links' pairs, and a hash of the groups.  Null and empty texts, and those
    whose bytes a tokenizer changes, have no tokens: zeros and an empty hash.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"

    def encode(batch: pa.RecordBatch) -> tuple[list[pa.Array], pa.Array, pa.Array]:
        both = tokenizers(path_a, path_b)
        numbers = np.zeros((batch.num_rows, 4), np.int64)
        hashes, links, at = [""] * batch.num_rows, [np.zeros(0, np.int64)] * batch.num_rows, 0
        for part in sliced(batch, 1, 1 << 20):
            found = [(at + i, *x) for i, x in enumerate(both.encode(part.column(1).to_pylist())) if x]
            at += part.num_rows
            if not found:
                continue
            rows, *ids = zip(*found, strict=True)
            ends = [np.cumsum([len(x) // 4 for x in side]) for side in ids]
            ids_a, ids_b = (np.frombuffer(b"".join(side), np.uint32) for side in ids)
            links_a, links_b, last_a, last_b = align(np.cumsum(both.a.lengths[ids_a]), np.cumsum(both.b.lengths[ids_b]))
            groups = np.diff(np.cumsum(last_a)[ends[0] - 1], prepend=0)
            owner = np.searchsorted(ends[0], links_a, "right")
            order = np.argsort(owner, kind="stable")
            pairs = (ids_b[links_b].astype(np.int64) << 32 | ids_a[links_a])[order]
            size = np.bincount(owner, minlength=len(rows))
            numbers[list(rows)] = np.stack([np.diff(ends[0], prepend=0), np.diff(ends[1], prepend=0), groups, size], 1)
            written = _written(both.a, both.b, ids_a, ids_b, last_a, last_b)
            for row, text, own in zip(rows, group_hashes(written, groups.tolist()), np.split(pairs, np.cumsum(size)[:-1]), strict=True):
                hashes[row], links[row] = text, own
        items, codes, totals = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        codes = codes.astype(np.min_scalar_type(len(items)))
        linked = pa.array([x.tobytes() for x in np.split(codes, np.cumsum(numbers[:-1, 3]))], pa.binary())
        columns = [batch.column(0), *(pa.array(c) for c in numbers.T), pa.array(hashes), linked]
        return columns, pa.array(items), pa.array(totals)

    rows, items = encoded_blocks(
        docs.select(id_col, F.col(text_col).cast("string")), encode,
        f"`{id_col}` {kind}, {counts}, groups_sha256 string, links binary", "long", "alignment", most_bytes=8 << 20,
    )
    totals = items.groupBy("item").agg(F.sum("number").alias("total"))
    side_b = F.shiftright("item", 32)
    highest = totals.groupBy(side_b.alias("_b")).agg(F.max("total").alias("_most"))
    totals = totals.join(highest, side_b == F.col("_b")).select("item", "total", (F.col("total") == F.col("_most")).alias("best"))
    answers = items.join(totals, "item").select(F.col("block").alias("_block"), "place", "total", "best")

    def look_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        place = answers["place"].to_numpy()
        total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        total[place], best[place] = answers["total"].to_numpy(), answers["best"].to_numpy()
        number = np.min_scalar_type(len(place))
        codes = [np.frombuffer(x.as_py(), number) for x in rows["links"]]
        new = [pa.array([int(side[c].sum()) for c in codes], pa.int64()) for side in (best, total)]
        out = rows.select([id_col, "n_a", "n_b", "n_groups", "n_links"])
        return out.append_column("n_best", new[0]).append_column("count_sum", new[1]).append_column("groups_sha256", rows["groups_sha256"])

    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("_block"))
        .applyInArrow(look_up, f"`{id_col}` {kind}, {counts}, n_best long, count_sum long, groups_sha256 string")
    )
