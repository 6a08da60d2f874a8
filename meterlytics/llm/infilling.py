"""Fill-in-the-middle rearrangement: a model sees a text's beginning and end, then learns its middle.

A text is cut at two line ends into prefix, middle and suffix, which are written in a new order with a mark
before each. All texts of an Arrow slice are moved at once, byte by byte:

1. One scan finds the line ends; random draws from the document's id pick the cuts.
2. Bytes between two cuts move by the same distance. The changes of that distance at the cuts form a
   difference array, whose running sum gives every byte's new place.
3. A scatter writes the bytes to their places, and a gather over the same distances reads them back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.shingles import slices

#: Marks before the prefix, the suffix and the middle. They have equal lengths and share no letter.
MARKS = (b"<P>", b"<S>", b"<M>")
MARK = len(MARKS[0])
#: Bytes whose places are held in memory at once.
BLOCK = 1 << 22

FORMS = np.array(["plain", "psm", "spm"])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets where each begins and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def _places(at: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """New places of ``size`` bytes, block by block: from each ``at`` on, bytes move by its shift.

    ``at`` ascends; of equal ones the last counts.
    """
    changes, shift = np.diff(shifts, prepend=0), 0
    for start in range(0, size, BLOCK):
        stop = min(start + BLOCK, size)
        first, last = np.searchsorted(at, [start, stop])
        moves = np.zeros(stop - start, np.int64)
        np.add.at(moves, at[first:last] - start, changes[first:last])
        moves[0] += shift
        moves = np.cumsum(moves)
        shift = moves[-1]
        yield slice(start, stop), moves + np.arange(start, stop)


def _marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of all marks that stand inside one text."""
    letters = [m[1] for m in MARKS]
    at = np.flatnonzero(data[:-2] == MARKS[0][0])
    at = at[(data[at + 2] == MARKS[0][2]) & np.isin(data[at + 1], letters)]
    return at[at + MARK <= offsets[np.searchsorted(offsets, at, "right")]]


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places after each line feed, how many stand before each text, and each text's number of lines."""
    ends = np.flatnonzero(data == ord("\n")) + 1
    before = np.searchsorted(ends, offsets, "right")
    sizes = np.diff(offsets)
    closed = np.zeros(len(sizes), bool)
    closed[sizes > 0] = data[offsets[1:][sizes > 0] - 1] == ord("\n")
    return ends, before[:-1], np.diff(before) + ((sizes > 0) & ~closed)


def _cut(ends: np.ndarray, before: np.ndarray, lines: np.ndarray, taken: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The place after each text's first ``taken`` lines."""
    inner = (taken > 0) & (taken < lines)
    place = np.where(taken == 0, offsets[:-1], offsets[1:])
    place[inner] = ends[(before + taken - 1)[inner]]
    return place


def rearrange(texts: pa.Array, draws: np.ndarray, percent: int, suffix_first: int) -> dict[str, pa.Array]:
    """Rearranged ``texts``, with four random ``draws`` each: two cuts, whether to cut, and the order."""
    data, offsets = _bytes(texts)
    ends, before, lines = _line_ends(data, offsets)
    points = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
    marked = np.zeros(len(lines), bool)
    marked[np.searchsorted(offsets, _marks(data, offsets), "right") - 1] = True
    form = np.where((lines == 0) | marked | (draws[:, 2] % 100 >= percent), 0,
                    np.where(draws[:, 3] % 100 < suffix_first, 2, 1))
    plain = form == 0
    begin, end = offsets[:-1], offsets[1:]
    left = np.where(plain, begin, _cut(ends, before, lines, points[:, 0], offsets))
    right = np.where(plain, begin, _cut(ends, before, lines, points[:, 1], offsets))
    prefix, suffix = left - begin, end - right

    target = offsets + np.append(0, np.cumsum(np.where(plain, 0, 3 * MARK)))
    new = target[:-1]
    # Where the first, the second and the third part begin, each after its mark.
    second, third = new + 2 * MARK + np.where(form == 2, suffix, prefix), new + 3 * MARK + prefix + suffix
    to_prefix, to_suffix = np.where(form == 2, [second, new + MARK], [new + MARK, second])
    shifts = np.column_stack([to_prefix - begin, third - left, np.where(plain, new, to_suffix) - right])
    moved = np.empty(target[-1], np.uint8)
    for block, places in _places(np.column_stack([begin, left, right]).ravel(), shifts.ravel(), len(data)):
        moved[places] = data[block]
    for part, mark in zip((to_prefix, to_suffix, third), MARKS, strict=True):
        moved[(part[~plain, None] - MARK) + np.arange(MARK)] = np.frombuffer(mark, np.uint8)

    # A code point is a byte that continues no other.
    points_before = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
    return {"n_lines": pa.array(lines), "form": pa.array(FORMS[form]),
            "prefix_chars": pa.array(points_before[left] - points_before[begin], mask=plain),
            "middle_chars": pa.array(points_before[right] - points_before[left], mask=plain),
            "text": _texts(moved, target)}


def restore(texts: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts of rearranged ones."""
    data, offsets = _bytes(texts)
    marks = _marks(data, offsets)
    cut = forms != "plain"
    marks = marks[cut[np.searchsorted(offsets, marks, "right") - 1]].reshape(-1, 3)
    begin, end = offsets[:-1], offsets[1:]
    first, second, third = (np.where(cut, begin, end) for _ in range(3))
    first[cut], second[cut], third[cut] = marks.T
    one, two, three = first + MARK, second + MARK, third + MARK
    spm = forms == "spm"
    prefix, prefix_size = np.where(spm, two, one), np.where(spm, third - two, second - one)
    suffix = np.where(spm, one, two)
    target = offsets - np.append(0, np.cumsum(np.where(cut, 3 * MARK, 0)))
    new = target[:-1]
    middle = new + np.where(cut, prefix_size, 0)
    rest = middle + np.where(cut, end - three, 0)
    shifts = np.column_stack([prefix - new, three - middle, np.where(cut, suffix, begin) - rest])
    back = np.empty(target[-1], np.uint8)
    for block, places in _places(np.column_stack([new, middle, rest]).ravel(), shifts.ravel(), len(back)):
        back[block] = data[places]
    return _texts(back, target)


def _rearranged(percent: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(0)):
                digests = bytes.fromhex("".join(batch.column(1)[own].to_pylist()))
                draws = np.frombuffer(digests, ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
                parts = rearrange(batch.column(0)[own], draws, percent, suffix_first)
                yield pa.record_batch([*parts.values(), batch.column(2)[own]], [*parts, "carried"])
    return run


def rearrange_for_infilling(documents: DataFrame, seed: int = 0, percent: int = 90, suffix_first: int = 50,
                            carry: list[str] | None = None) -> DataFrame:
    """Rearrange ``percent`` of all texts, ``suffix_first`` percent of those with the suffix before the prefix.

    Reads ``doc_id`` and ``text``, and returns a row per input row: ``text`` as rearranged, ``form`` (``psm``:
    prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: unchanged), ``n_lines``, the code
    points of ``prefix_chars`` and ``middle_chars`` (null if plain), and a struct ``carried`` with the columns
    named in ``carry`` (``doc_id`` by default). Cuts depend on the seed, the id and the text alone. Null and
    empty texts, and texts that hold a mark, stay plain; a null becomes an empty text. Rows without an
    id are drawn alike.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), draw.alias("draw"),
                            F.struct(*(carry or ["doc_id"])).alias("carried"))
    return rows.mapInArrow(_rearranged(percent, suffix_first),
                           "n_lines long, form string, prefix_chars long, middle_chars long, text string, "
                           f"carried {rows.schema['carried'].dataType.simpleString()}")


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for own in slices(batch.column(0)):
            texts = restore(batch.column(0)[own], np.array(batch.column(1)[own].to_pylist(), object))
            yield pa.record_batch([texts, batch.column(2)[own]], ["text", "carried"])


def restore_texts(rearranged: DataFrame, carry: list[str]) -> DataFrame:
    """Original texts of ``text`` and ``form`` as ``rearrange_for_infilling`` returned them.

    Returns a row per input row: ``text``, and a struct ``carried`` with the columns named in ``carry``.
    """
    rows = rearranged.select("text", "form", F.struct(*carry).alias("carried"))
    return rows.mapInArrow(_restored, f"text string, carried {rows.schema['carried'].dataType.simpleString()}")
