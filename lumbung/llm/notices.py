"""Find licence notices, exact or slightly changed, in whole texts.

A notice may appear with a few characters inserted, dropped or changed. Split
into one piece more than the errors allowed, at least one piece is still exact.
So a fast search for the pieces finds every place worth a closer look, and only
there a fuzzy regular expression checks the errors and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lumbung.llm.arrays import ALPHANUMERIC, LOWER, blocks, find_words, word_hashes

# A phrase, its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short notices, lower case with single spaces, and their labels.
NOTICES = {
    "licensed under the apache license, version 2.0": "apache",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
ERROR_SHARE = 0.08  # errors allowed for each character of a notice


def errors_allowed(notice: str) -> int:
    return max(1, int(len(notice) * ERROR_SHARE))


def pieces(notice: str) -> list[tuple[int, str]]:
    """(place, piece): the notice cut into one piece more than its errors."""
    edges = np.linspace(0, len(notice), errors_allowed(notice) + 2).astype(int)
    return [(int(a), notice[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


class NoticeSearch:
    """Finds the spans of fuzzy notices in lower-cased text."""

    def __init__(self, notices: dict[str, str] | None = None):
        self.notices = list((NOTICES if notices is None else notices).items())
        self.patterns = [
            regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors_allowed(notice)}}}") for notice, _ in self.notices
        ]
        self.seeds = [
            (piece.encode(), number, place) for number, (notice, _) in enumerate(self.notices) for place, piece in pieces(notice)
        ]

    def find(self, text: bytes, edges: np.ndarray) -> Iterator[tuple[int, int, int, str, int]]:
        """(row, start, end, label, errors) in bytes, for texts that begin and end at ``edges``."""
        places: dict[int, list[int]] = {}
        for seed, number, place in self.seeds:
            at = text.find(seed)
            while at >= 0:
                places.setdefault(number, []).append(at - place)
                at = text.find(seed, at + 1)
        for number, found in places.items():
            notice, label = self.notices[number]
            slack = errors_allowed(notice)
            done = -1
            for at in sorted(set(found)):
                if at + slack < done:
                    continue
                row = int(np.searchsorted(edges, min(max(at + slack, 0), edges[-1] - 1), side="right")) - 1
                low, high = max(at - slack, edges[row]), min(at + len(notice) + 2 * slack, edges[row + 1])
                window = text[low:high].decode("utf-8", "replace")
                match = self.patterns[number].search(window)
                if match:
                    start = low + len(window[: match.start()].encode())
                    done = start + len(match.group().encode())
                    yield row, start, done, label, sum(match.fuzzy_counts)


def _phrase_starts(hashes: np.ndarray, first: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The words at which a phrase, given by its words' hashes, begins within one text."""
    places = len(hashes) - len(phrase) + 1
    if places <= 0:
        return np.zeros(0, dtype=np.int64)
    same = hashes[:places] == phrase[0]
    for step in range(1, len(phrase)):
        same &= hashes[step : step + places] == phrase[step]
    at = np.flatnonzero(same)
    row = np.searchsorted(first, at, side="right") - 1
    return at[at + len(phrase) <= first[row + 1]]


SCANNED = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label: string, start: long, stop: long, errors: long>>"
)
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("errors", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = NoticeSearch()
    phrases = []
    for phrase, label in PHRASES.items():
        block = next(blocks(pa.array([phrase])))
        phrases.append((word_hashes(block.data, find_words(block, ALPHANUMERIC)), label))
    for batch in batches:
        columns: list[list] = [[] for _ in range(8)]
        for block in blocks(batch.column(1)):
            data = LOWER[block.data]
            words = find_words(block, ALPHANUMERIC)
            hashes = word_hashes(data, words)
            starts: dict[int, list[int]] = {}
            labels: dict[int, set[str]] = {}
            for phrase, label in phrases:
                for at in _phrase_starts(hashes, words.first, phrase).tolist():
                    row = int(np.searchsorted(words.first, at, side="right")) - 1
                    starts.setdefault(row, []).append(at - int(words.first[row]))
                    labels.setdefault(row, set()).add(label)
            notices: dict[int, list[dict]] = {}
            for row, start, stop, label, errors in search.find(data.tobytes(), block.offsets):
                before = block.data[block.offsets[row] : stop]
                letters = np.cumsum((before & 0xC0) != 0x80)
                place = start - int(block.offsets[row])
                span = {"label": label, "start": int(letters[place - 1]) if place else 0, "stop": int(letters[-1]), "errors": errors}
                notices.setdefault(row, []).append(span)
            sizes = np.diff(words.first).tolist()
            for row in range(len(block)):
                at, base, own = starts.get(row), labels.get(row, set()), notices.get(row, [])
                sure = [1 - n["errors"] / max(1, n["stop"] - n["start"]) for n in own]
                values = (
                    sizes[row], len(at) if at else 0, min(at) if at else None, max(at) if at else None,
                    ",".join(sorted(base)), ",".join(sorted(base | {n["label"] for n in own})),
                    1.0 if at else max([0.0, *sure]), sorted(own, key=lambda n: (n["start"], n["stop"], n["label"])),
                )
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _FOUND]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *arrays],
            names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"],
        )


def scan_notices(documents: DataFrame) -> DataFrame:
    """Licence notices of every row of ``documents`` (doc_id, text).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. ``n_base`` counts the places where the words of one of
    PHRASES stand in a row; ``first_word`` and ``last_word`` are the first and
    last of them, or null. ``notices`` lists the fuzzy matches of NOTICES with
    their spans in characters and their errors. ``labels`` joins the labels of
    both kinds. The score is 1 for a phrase, else the share of right characters
    in the best notice, or 0. Null and empty texts have no words and no labels;
    repeated rows are scanned each.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, SCANNED)


def document_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in a source folder's documents."""
    return scan_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
