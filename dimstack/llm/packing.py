"""Pack tokenized documents into training sequences with minimum bin slack.

A document is cut into full windows and one remainder.  Pieces of one length
are interchangeable, so packing needs only the number of pieces of each length
(at most ``capacity`` numbers, whatever the corpus).  For each sequence a
subset-sum table held in bits finds the remaining lengths that fill it closest
to capacity; the same filling is repeated while the pieces last.  Documents
are then matched to places by their number within their length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.common import hashed_slice, numbered, staged


#: How the tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible
    Latin-1 characters for themselves, later characters for the others in order."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Token ids of a byte-level BPE, as little-endian unsigned 32-bit bytes.

    Reads a tokenizer file whose ids follow the order of its merges, and
    treats special tokens in a text as the tokenizer does.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = _byte_names()
        vocabulary = self.tokenizer.get_vocab().items()
        ranks = {bytes(names[c] for c in word): i for word, i in vocabulary if word not in specials}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)

    def tokens(self) -> list[bytes]:
        """The bytes of every id."""
        return [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Token ids; unless ``special``, the strings of special tokens are ordinary text."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # the faster encoder gives up on white space of about a million characters
            self.tokenizer.encode_special_tokens = not special
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str) -> bytes:
        return self.ids(text).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut at every ``capacity`` ids."""
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(tokenizer_path), array("I", [end_id]).tobytes()
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append(i)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
            longs = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *longs],
                names=[id_col, "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(cut, schema)


def _fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which length come closest to filling ``room``."""
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        copies, part = min(counts[length], room // length), 1
        while copies > 0:
            part = min(part, copies)
            reach |= reach << (part * length)
            copies -= part
            part *= 2
        reach &= (2 << room) - 1
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def fillings(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first number, end number, first
    sequence, pieces of that length in a sequence, their offset)."""
    counts = {n: c for n, c in histogram.items() if c}
    taken = dict.fromkeys(counts, 0)
    places, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = _fill({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(counts[n] // k for n, k in used.items()), 0
        for n, k in sorted(used.items(), reverse=True):
            places.append((n, taken[n], taken[n] + times * k, sequence, k, offset))
            taken[n] += times * k
            offset += n * k
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
        sequence += times
    return places


def pack_sequences(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the
    driver; the table of places it returns is as bounded and is broadcast.
    An empty table gives an empty result.
    """
    pieces = staged(pieces, "packing")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        fillings(histogram, capacity), "length long, _from long, _to long, _first long, _each long, _at long"
    )
    order = [F.col(c) for c in (id_col, "start", "ids_crc32")]
    numbers = numbered(pieces, ["length"], hashed_slice([id_col, "start"], 1024), order).drop("group_rows")
    step = F.col("number") - F.col("_from")
    return (
        numbers.join(F.broadcast(places), "length")
        .where("number >= _from and number < _to")
        .select(
            id_col, "start", "length", "ids_crc32", "doc_tokens",
            (F.col("_first") + F.floor(step / F.col("_each"))).alias("sequence_id"),
            (F.col("_at") + step % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
