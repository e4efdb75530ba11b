"""Finds every window of consecutive symbols that already occurs earlier in a corpus.

Comparing all windows of all documents would shuffle one row per symbol. Here
consecutive windows that share their smallest rolling hash of a few symbols (a
trigger) travel as one phrase, about one row in a dozen symbols. Equal windows
have equal triggers, whatever surrounds them, so they always meet:

1. Each task cuts its documents into phrases. A phrase that repeats within the
   task is settled at once; only its first occurrence is sent on.
2. Phrases are grouped by trigger. Later occurrences of a phrase are repeats in
   full. A trigger with a single phrase needs nothing else, unless it stands in
   the phrase more than once: text that repeats itself at short distance, as
   "la la la", has equal windows within one phrase. Such phrases and those of a
   trigger found in different ones leave their first occurrence open: some of
   their windows may still be equal.
3. The windows of open phrases are read from the documents at their
   coordinates and compared one by one.

The result covers all documents whole, with no cap on how often a window or a
trigger occurs. A trigger that occurs in very many phrases of a task skips
step 2, where it could crowd one group, and goes straight to step 3, whose keys
are spread over the windows. Hashes have 64 bits, of which at least 56 travel to
decide whether phrases or windows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretlake.llm import text_arrays as ta
from pretlake.llm.common import document_order, parts

_OPEN, _REPEATED, _UNSETTLED, _PERIODIC = 0, 1, 2, 3
_PACKED = "part int, data binary"
#: Deal documents into parts, alike in Spark's and NumPy's integers.
_PRIME, _FACTOR = 2_147_483_647, 48_271
#: Phrases that a task gathers before it looks for repeats among them and sends them on.
_PHRASES_AT_ONCE = 2_000_000
#: Text in one group at most, on average: a worker needs some thirty times as much memory for it.
_BYTES_PER_GROUP = 12_000_000
#: Phrases with one trigger that a task sends to the trigger's group at most.
_PHRASES_PER_TRIGGER = 256


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``size`` words or bytes; triggers span ``trigger`` of them.

    A window repeats if an equal one starts in a document with a smaller id or,
    with ``within_documents``, earlier in the same document.
    """

    size: int
    trigger: int
    of_words: bool
    within_documents: bool

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash symbols of the rows and each row's range of them."""
        if not self.of_words:
            return ta.byte_symbols(data), offsets
        starts, ends, rows = ta.word_bounds(data, offsets)
        return ta.word_hashes(data, starts, ends), rows


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _periodic(grams: np.ndarray, starts: np.ndarray, spans: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """Whether each phrase, of ``spans`` trigger-sized runs from ``starts`` on, holds its trigger more than once."""
    if not len(starts):
        return np.empty(0, bool)
    first = np.cumsum(spans) - spans
    at = np.arange(spans.sum()) + np.repeat(starts - first, spans)
    return np.add.reduceat(grams[at] == np.repeat(trigger, spans), first, dtype=np.int64) > 1


def _phrases(symbols: np.ndarray, rows: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, trigger and content hash of every phrase, and whether
    some of its own windows may be equal and count as repeats."""
    size = windows.size
    if len(symbols) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    sums = ta.running_sums(symbols)
    grams = ta.gram_hashes(sums, windows.trigger)
    least = _sliding_minimum(grams, size - windows.trigger + 1)
    n = len(least)
    change = np.ones(n + 1, bool)
    change[1:n] = least[1:] != least[:-1]
    long_enough = np.flatnonzero(np.diff(rows) >= size)
    change[rows[long_enough]] = True
    change[rows[long_enough + 1] - size + 1] = True
    bounds = np.flatnonzero(change)
    starts, ends = bounds[:-1], bounds[1:]
    row = np.searchsorted(rows, starts, "right") - 1
    whole = starts + size <= rows[row + 1]
    starts, ends, row = starts[whole], ends[whole], row[whole]
    trigger = least[starts]
    periodic = _periodic(grams, starts, ends - starts + size - windows.trigger, trigger) if windows.within_documents else np.zeros(len(starts), bool)
    return row, (starts - rows[row]).astype(np.uint64), (ends - starts).astype(np.uint32), trigger, ta.span_hashes(sums, starts, ends + size - 1), periodic


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys: whether each element begins a new value."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _repeats(new: np.ndarray, doc: np.ndarray, at: np.ndarray, windows: Windows) -> np.ndarray:
    """Which elements repeat an earlier one: groups start at ``new`` and are in document order.

    Rows of equal id and text hold the same elements at the same places; none of them is earlier.
    """
    if not len(doc):
        return ~new
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = doc > doc[first]
    return later | ((doc == doc[first]) & (at > at[first])) if windows.within_documents else later


def _dealt(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Packs the elements of each part into one row."""
    order = np.argsort(part, kind="stable")
    ids, starts = np.unique(part[order], return_index=True)
    columns = [c[order] for c in columns]
    cuts = np.append(starts, len(part))
    data = [ta.packed(*(c[a:b] for c in columns)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])


def _part_of(key: np.ndarray, n: int) -> np.ndarray:
    return (key % np.uint64(n)).astype(np.int32)


def _part_of_document(doc: np.ndarray, n: int) -> np.ndarray:
    return (doc % _PRIME * _FACTOR % _PRIME % n).astype(np.int32)


def _joined_spans(doc: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adjacent spans of a document as one; the input is sorted by document and start."""
    if not len(doc):
        return doc, at, n
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return doc[first], at[first], np.add.reduceat(n, first).astype(np.uint32)


def _cut(windows: Windows, n_parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sent(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc, at, n, trigger, content, periodic = (np.concatenate(c) for c in zip(*found, strict=True))
        if len(doc) and (doc[1:] < doc[:-1]).any():
            order = np.argsort(doc, kind="stable")
            doc, at, n, trigger, content, periodic = (c[order] for c in (doc, at, n, trigger, content, periodic))
        order = np.argsort(content, kind="stable")
        repeated = np.zeros(len(doc), bool)
        repeated[order] = _repeats(_first_of(content[order]), doc[order], at[order], windows)
        covered = _joined_spans(doc[repeated], at[repeated], n[repeated])
        doc, at, n, trigger, content, periodic = (c[~repeated] for c in (doc, at, n, trigger, content, periodic))
        order = np.lexsort((content, trigger))
        new = _first_of(trigger[order])
        distinct = np.cumsum(_first_of(content[order], trigger[order]))
        rank = distinct - distinct[np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else distinct
        state = np.where(periodic, np.uint8(_PERIODIC), np.uint8(_OPEN))
        state[order[rank >= _PHRASES_PER_TRIGGER]] = _UNSETTLED
        part = np.where(state == _UNSETTLED, _part_of(content, n_parts), _part_of(trigger, n_parts))
        zeros = np.zeros(len(covered[0]), np.uint64)
        return _dealt(
            np.concatenate([part, _part_of_document(covered[0], n_parts)]),
            np.concatenate([state, np.full(len(zeros), _REPEATED, np.uint8)]),
            # Triggers that are mixed up only open more windows, and the part tells their lowest bits
            # apart. Contents that are mixed up would delete text, so most of the volume is theirs.
            np.concatenate([trigger >> np.uint64(32), zeros]).astype(np.uint32),
            np.concatenate([content >> np.uint64(8), zeros]),
            *(np.concatenate(pair) for pair in zip((doc, at, n), covered, strict=True)),
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            data, offsets = ta.text_buffer(batch["text"])
            ids, marks = batch["doc"].to_numpy(), batch["mark"].to_numpy().astype(np.uint64) << np.uint64(32)
            for i, j in ta.slices(offsets):
                own = data[offsets[i] : offsets[j]]
                row, at, n, trigger, content, periodic = _phrases(*windows.symbols(own, offsets[i : j + 1] - offsets[i]), windows)
                found.append((ids[i:j][row], at + marks[i:j][row], n, trigger, content, periodic))
                waiting += len(row)
                if waiting >= _PHRASES_AT_ONCE:
                    yield sent(found)
                    found, waiting = [], 0
        if waiting:
            yield sent(found)

    return cut


_PHRASE = (np.uint8, np.uint32, np.uint64, np.int64, np.uint64, np.uint32)
_SPAN = (np.uint8, np.int64, np.uint64, np.uint32)
_WINDOW = (np.uint8, np.uint64, np.int64, np.uint64, np.uint32)


def _to_documents(n_parts: int, *spans: tuple[int, np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    state = np.concatenate([np.full(len(doc), s, np.uint8) for s, doc, _, _ in spans])
    doc, at, n = (np.concatenate([s[k] for s in spans]) for k in (1, 2, 3))
    return pa.Table.from_batches([_dealt(_part_of_document(doc, n_parts), state, doc, at, n)])


def _compare_phrases(windows: Windows, n_parts: int) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        state, trigger, content, doc, at, n = ta.unpacked(group["data"].to_pylist(), *_PHRASE)
        passed = [(s, doc[state == s], at[state == s], n[state == s]) for s in (_REPEATED, _UNSETTLED)]
        of = np.flatnonzero((state == _OPEN) | (state == _PERIODIC))
        of = of[np.argsort(trigger[of])]
        new = _first_of(trigger[of])
        alone = new & np.append(new[1:], True) if len(new) else new
        of = of[~alone | (state[of] == _PERIODIC)]
        of = of[np.lexsort((at[of], doc[of], content[of], trigger[of]))]
        periodic, trigger, content, doc, at, n = (c[of] for c in (state == _PERIODIC, trigger, content, doc, at, n))
        new = _first_of(trigger, content)
        repeated = _repeats(new, doc, at, windows)
        # A trigger that stands once in one phrase is settled; others leave first occurrences open.
        by_trigger = np.cumsum(_first_of(trigger)) - 1
        phrases = np.bincount(by_trigger, weights=new) if len(new) else np.empty(0)
        unsettled = ~repeated & (periodic | (phrases[by_trigger] > 1)) if len(new) else repeated
        order = np.flatnonzero(repeated)
        order = order[np.lexsort((at[order], doc[order]))]
        return _to_documents(
            n_parts, *passed, (_REPEATED, *_joined_spans(doc[order], at[order], n[order])), (_UNSETTLED, doc[unsettled], at[unsettled], n[unsettled])
        )

    return compare


def _spans_by_row(docs: pa.Table, spans: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """State, row of ``docs``, start and length of each span; a document that is listed twice has its spans twice."""
    state, doc, at, n = spans
    marks, at = at >> np.uint64(32), (at & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ids, row_marks = docs["doc"].to_numpy(), docs["mark"].to_numpy().astype(np.uint64)
    if row_marks.any():
        # Equal rows have each sent the same spans.
        order = np.lexsort((state, n, at, marks, doc))
        order = order[_first_of(*(c[order] for c in (doc, marks, at, n, state)))]
    else:
        order = np.argsort(doc, kind="stable")
    key = np.rec.fromarrays([doc[order], marks[order]], names="doc,mark") if row_marks.any() else doc[order]
    rows = np.rec.fromarrays([ids, row_marks], names="doc,mark") if row_marks.any() else ids
    first, last = np.searchsorted(key, rows, "left"), np.searchsorted(key, rows, "right")
    count = last - first
    row = np.repeat(np.arange(len(ids)), count)
    pick = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
    return state[pick], row, at[pick], n[pick].astype(np.int64)


def _read_windows(windows: Windows, n_parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def read(docs: pa.Table, group: pa.Table) -> pa.Table:
        spans = ta.unpacked(group["data"].to_pylist(), *_SPAN)
        settled = spans[0] == _REPEATED
        known = [c[settled] for c in spans[1:]]
        state, row, at, n = _spans_by_row(docs, tuple(c[~settled] for c in spans))
        data, offsets = ta.text_buffer(docs["text"])
        ids, marks = docs["doc"].to_numpy(), docs["mark"].to_numpy().astype(np.uint64) << np.uint64(32)
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for i, j in ta.slices(offsets):
            a, b = np.searchsorted(row, [i, j])
            if a == b:
                continue
            symbols, rows = windows.symbols(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            sums = ta.running_sums(symbols)
            of = np.repeat(np.arange(a, b), n[a:b])
            start = at[of] + np.arange(len(of)) - np.repeat(np.cumsum(n[a:b]) - n[a:b], n[a:b])
            begin = rows[row[of] - i] + start
            found.append((ta.span_hashes(sums, begin, begin + windows.size), ids[row[of]], start.astype(np.uint64) + marks[row[of]]))
        key, doc, start = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((start, doc, key))
        key, doc, start = key[order], doc[order], start[order]
        repeated = _repeats(_first_of(key), doc, start, windows)
        order = np.flatnonzero(repeated)
        order = order[np.lexsort((start[order], doc[order]))]
        more = _joined_spans(doc[order], start[order], np.ones(len(order), np.uint32))
        doc_known, at_known, n_known = (np.concatenate(pair) for pair in zip(known, more, strict=True))
        key, doc, start = key[~repeated], doc[~repeated], start[~repeated]
        return pa.Table.from_batches(
            [
                _dealt(
                    np.concatenate([_part_of(key, n_parts), _part_of_document(doc_known, n_parts)]),
                    np.repeat(np.array([_OPEN, _REPEATED], np.uint8), [len(key), len(doc_known)]),
                    np.concatenate([key >> np.uint64(8), np.zeros(len(doc_known), np.uint64)]),
                    np.concatenate([doc, doc_known]),
                    np.concatenate([start, at_known]),
                    np.concatenate([np.ones(len(key), np.uint32), n_known]),
                )
            ]
        )

    return read


def _compare_windows(windows: Windows, n_parts: int) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        state, key, doc, at, n = ta.unpacked(group["data"].to_pylist(), *_WINDOW)
        known = state == _REPEATED
        of = np.flatnonzero(~known)
        of = of[np.lexsort((at[of], doc[of], key[of]))]
        of = of[_repeats(_first_of(key[of]), doc[of], at[of], windows)]
        of = of[np.lexsort((at[of], doc[of]))]
        return _to_documents(n_parts, (_REPEATED, doc[known], at[known], n[known]), (_REPEATED, *_joined_spans(doc[of], at[of], n[of])))

    return compare


def _removal(windows: Windows) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(docs: pa.Table, group: pa.Table) -> pa.Table:
        _, row, at, n = _spans_by_row(docs, tuple(ta.unpacked(group["data"].to_pylist(), *_SPAN)))
        data, offsets = ta.text_buffer(docs["text"])
        texts, sizes, firsts, lengths, counts = [], [], [], [], []
        for i, j in ta.slices(offsets):
            own, bounds = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            words = ta.word_bounds(own, bounds) if windows.of_words else None
            rows = words[2] if words else bounds
            a, b = np.searchsorted(row, [i, j])
            depth = np.zeros(rows[-1] + 1, np.int32)
            begin = rows[row[a:b] - i] + at[a:b]
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + n[a:b] + windows.size - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edge = np.zeros(len(gone) + 1, bool)
            edge[rows] = True
            before, after = np.append(False, gone[:-1]), np.append(gone[1:], False)
            first = np.flatnonzero(gone & (~before | edge[:-1]))
            last = np.flatnonzero(gone & (~after | edge[1:])) + 1
            of = np.searchsorted(rows, first, "right") - 1
            firsts.append(first - rows[of])
            lengths.append(last - first)
            counts.append(np.bincount(of, minlength=j - i))
            sizes.append(np.diff(rows))
            texts += _kept_words(own, bounds, words, ~gone) if words else _kept_bytes(own, bounds, ~gone)
        spans = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.empty(0, np.int64), *firsts])), pa.array(np.concatenate([np.empty(0, np.int64), *lengths]))], ["start", "length"]
        )
        ends = np.concatenate([np.zeros(1, np.int64), *counts]).cumsum().astype(np.int32)
        return pa.table(
            [docs["doc_id"], pa.array(np.concatenate([np.empty(0, np.int64), *sizes])), pa.ListArray.from_arrays(pa.array(ends), spans), pa.array(texts, pa.binary())],
            ["doc_id", "size", "removed", "kept"],
        )

    return remove


def _kept_bytes(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> list[bytes]:
    rest = data[keep].tobytes()
    cuts = np.append(0, np.cumsum(keep))[bounds]
    return [rest[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _kept_words(data: np.ndarray, bounds: np.ndarray, words: tuple[np.ndarray, np.ndarray, np.ndarray], keep: np.ndarray) -> list[bytes]:
    """The kept words of each row, joined by one space."""
    starts, ends, _ = words
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[keep]] += 1
    inside[ends[keep]] -= 1
    text = np.where(np.cumsum(inside[:-1], dtype=np.int8) > 0, data, np.uint8(32)).tobytes()
    return [b" ".join(text[a:b].split()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _groups(least: int, size: int) -> int:
    """How many groups ``size`` bytes of text are dealt into: ``least``, or more where these would outgrow a worker."""
    return max(least, -(-size // _BYTES_PER_GROUP))


def without_repeats(documents: DataFrame, windows: Windows) -> DataFrame:
    """Removes every symbol that lies in a window with an earlier equal one.

    Returns, for each row of ``documents`` (``doc_id``, ``text``; other columns
    are ignored): ``doc_id``, ``size`` (its words or bytes), ``removed`` (maximal
    spans of removed words or bytes: start and length, in order) and ``kept``
    (UTF-8: the remaining bytes, or the remaining words joined by one space).

    Null texts count as empty. Rows without an id come after all others. Rows
    that repeat an id are told apart by their texts: equal ones get the same
    result, and different ones are compared as parts of one document.
    """
    rows = documents.select("doc_id", document_order().alias("doc"), "text")
    per_id = rows.groupBy("doc").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size"))
    most, size = per_id.agg(F.max("n"), F.sum("size")).first()
    repeated_ids = (most or 0) > 1
    n_parts = _groups(parts(documents.sparkSession), size or 0)
    rows = rows.withColumn("mark", F.crc32(F.coalesce("text", F.lit(""))) if repeated_ids else F.lit(0).cast("long"))
    mixed = F.pmod(F.pmod("doc", F.lit(_PRIME)) * _FACTOR, F.lit(_PRIME))
    by_part = rows.withColumn("part", F.pmod(mixed, F.lit(n_parts)).cast("int")).groupBy("part")
    phrases = rows.select("doc", "text", "mark").mapInArrow(_cut(windows, n_parts), _PACKED)
    spans = phrases.groupBy("part").applyInArrow(_compare_phrases(windows, n_parts), _PACKED)
    opened = by_part.cogroup(spans.groupBy("part")).applyInArrow(_read_windows(windows, n_parts), _PACKED)
    settled = opened.groupBy("part").applyInArrow(_compare_windows(windows, n_parts), _PACKED)
    return by_part.cogroup(settled.groupBy("part")).applyInArrow(
        _removal(windows), "doc_id long, size long, removed array<struct<start: long, length: long>>, kept binary"
    )
