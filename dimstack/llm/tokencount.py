"""Count the tokens of a unigram tokenizer without producing them.

An Aho-Corasick automaton lists every vocabulary piece in a text.  One pass of
dynamic programming carries, for each end, the best score and the number of
pieces that reach it.  Equal scores resolve as tokenizers do: the split whose
last piece starts first wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space


class UnigramCounter:
    """Piece counts under a unigram vocabulary with byte fallback.

    A character outside the vocabulary costs ten more than the worst piece
    and counts one piece for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float], remember: int = 500_000):
        import ahocorasick

        self.trie = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.trie.add_word(piece, (len(piece), score))
        self.trie.make_automaton()
        self.unknown = min(pieces.values()) - 10
        self.ring = max(map(len, pieces)) + 1
        # A text can be cut before a space if no piece continues across one.
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, int] = {}
        self.remember = remember

    def best(self, text: str) -> int:
        """Pieces in the best split of ``text``, spaces already replaced."""
        ring = self.ring
        scores, counts = [0.0] * ring, [0] * ring
        matches = self.trie.iter(text)
        end, match = next(matches, (-1, None))
        for i, char in enumerate(text):
            top = count = None
            alone = False
            while end == i:
                length, score = match
                alone = alone or length == 1
                before = (i + 1 - length) % ring
                score += scores[before]
                if top is None or score > top:  # matches come longest first
                    top, count = score, counts[before] + 1
                end, match = next(matches, (-1, None))
            if not alone:
                score = scores[i % ring] + self.unknown
                if top is None or score > top:
                    top, count = score, counts[i % ring] + len(char.encode("utf-8", "replace"))
            scores[(i + 1) % ring], counts[(i + 1) % ring] = top, count
        return counts[len(text) % ring]

    def count(self, text: str) -> int:
        """Pieces of a text as the tokenizer sees it, with a space put before it."""
        if not text:
            return 0
        if not self.cuts or "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return self.best(SPACE + text.replace(" ", SPACE))
        known, words = self.known, text.split(" ")
        try:
            return sum([known[w] for w in words])
        except KeyError:
            if len(known) > self.remember:
                known.clear()
            for word in set(words):
                if word not in known:
                    known[word] = self.best(SPACE + word)
            return sum([known[w] for w in words])


@lru_cache(maxsize=2)
def unigram_counter(model_path: str) -> UnigramCounter:
    """The scored pieces of a SentencePiece model file, read as a unigram vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
    return UnigramCounter({model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not special(i)})


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens``, ``n_chars`` and ``n_bytes`` of every whole text; 0 where it is null or empty."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(model_path)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py() or "") for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), counts, batch.column(2), batch.column(3)], names=[id_col, "n_tokens", "n_chars", "n_bytes"]
            )

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sizes = [F.length(text).cast("long").alias("n_chars"), F.octet_length(text).cast("long").alias("n_bytes")]
    return docs.select(id_col, text.alias(text_col), *sizes).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, n_chars long, n_bytes long"
    )
