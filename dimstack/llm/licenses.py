"""Find licence notices and identifier tags in documents.

One Aho-Corasick automaton finds all phrases in a single pass over a
document's words.  Where it meets an SPDX identifier tag, the expression after
the tag (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is parsed
with a shunting yard and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and the label of each.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Further names and opening words of licence texts.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc by nc 4 0": "cc-by-nc",
    "cc by nc sa 4 0": "cc-by-nc-sa",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"

#: How far a licence restricts reuse, from 0 (free) to 1 (no reuse).
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.15,
    "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TAGGED = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"OR": 1, "AND": 2, "WITH": 3}


def family(identifier: str) -> str:
    """The label of an SPDX identifier: its longest known prefix, or itself."""
    name = identifier.lower()
    return max((x for x in RESTRICTION if name == x or name.startswith(x + "-")), key=len, default=name)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels and restriction of a licence expression.

    ``AND`` binds its user to the stricter side, ``OR`` leaves a choice of the
    milder one, and an exception after ``WITH`` halves the restriction.  Text
    after the expression's end is ignored; an incomplete expression counts as
    far as it can be read.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        if operator == "(" or len(values) < 2:
            return
        (more, right), (labels, left) = values.pop(), values.pop()
        if operator == "WITH":
            values.append((labels, left / 2))
        else:
            values.append((labels | more, max(left, right) if operator == "AND" else min(left, right)))

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.upper()
        if word in _BINDS:
            if operand_next:
                break
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        else:
            if not operand_next:
                break
            exception = waiting[-1:] == ["WITH"]
            label = family(token)
            values.append((set(), 0.0) if exception else ({label}, RESTRICTION.get(label, UNKNOWN_RESTRICTION)))
            operand_next = False
    while waiting:
        apply(waiting.pop())
    return (set().union(*(labels for labels, _ in values)), max((r for _, r in values), default=0.0))


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """(words, base places, first word, last word, base labels, labels, score)."""
    # Bytes as characters: each phrase is ASCII, and other letters stay word characters.
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, score = [], set(), set(), 0.0
    counted, at, tagged = 0, 0, False
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase)
        if phrase in BASE_PHRASES:
            # Phrases of several words end in order but may start out of order.
            if start >= at:
                counted += line.count(" ", at, start)
                at = start
                starts.append(counted - 1)
            else:
                starts.append(counted - line.count(" ", start, at) - 1)
            base.add(BASE_PHRASES[phrase])
        if phrase == TAG:
            tagged = True
        else:
            label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
            labels.add(label)
            score = max(score, RESTRICTION[label])
    for expression in _TAGGED.findall(text) if tagged else ():  # one search finds all tags
        more, restriction = evaluate(expression)
        labels |= more
        score = max(score, restriction)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), score,
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every document.

    Words are runs of letters and digits after lower-casing A-Z.  ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` are about the phrases of
    ``BASE_PHRASES``; ``labels`` adds other notices and identifier tags.
    ``score`` is the strictest restriction found, 0 without any licence.  A
    null or empty text has no words and no labels.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *names])

    schema = f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)
