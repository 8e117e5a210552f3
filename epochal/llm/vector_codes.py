"""Vectors compressed to one small number per part, with codebooks learnt by bounded k-means.

Vectors are scaled to integers and cut into equal parts. Each part position has a codebook, whose
entries move to the mean of the parts nearest to them, round by round. Which entry is nearest is
decided with the adaptive bounds of Drake and Hamerly: each part keeps an upper bound for the distance
to its entry, lower bounds for the next `b` entries in order, and one bound for all others. Entries
move little, so most parts are settled by their bounds; the rest is decided by exact integer
distances. `b` shrinks to what the parts still need. Bounds are stored beside the vectors, so
a round reads what the one before wrote and can be repeated when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.session import Scratch

# Scaled components stay below this, so that squared distances are exact in 64 bits.
LARGEST = 1 << 27
# The share of parts that may need more bounds than are kept; they are compared with all entries.
UNSERVED = 0.02
STATE = "row {row}, ints array<int>, code array<tinyint>, upper array<float>, near array<tinyint>, lower array<float>, needed array<tinyint>"


@dataclass
class Compressed:
    vectors: DataFrame  # the kept columns, `codes` (one per part) and `error`
    codebooks: np.ndarray  # part, entry, component


def distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part to each entry."""
    apart = parts[:, None, :] - book[None, :, :]
    return (apart * apart).sum(axis=2)


def _floats(exact: np.ndarray, up: bool) -> np.ndarray:
    """Square-root distances as floats that are surely not below (`up`) or not above the true ones."""
    return np.nextafter(exact.astype(np.float32), np.float32(np.inf if up else -np.inf))


@dataclass
class Bounds:
    """For the parts at one position: the nearest entry, an upper bound for its distance, the next
    nearest entries with lower bounds, and in `lower`'s last column the bound for all other entries."""

    code: np.ndarray
    upper: np.ndarray
    near: np.ndarray
    lower: np.ndarray
    needed: np.ndarray


def compare_with_all(parts: np.ndarray, book: np.ndarray, b: int) -> Bounds:
    far = distances(parts, book)
    order = np.argsort(far, axis=1, kind="stable")
    roots = np.sqrt(np.take_along_axis(far, order, axis=1).astype(float))
    rest = roots[:, 1 + b : 2 + b] if len(book) > 1 + b else np.full((len(parts), 1), np.inf)
    lower = _floats(np.hstack([roots[:, 1 : 1 + b], rest]), up=False)
    return Bounds(order[:, 0], _floats(roots[:, 0], up=True), order[:, 1 : 1 + b], lower, np.full(len(parts), b + 1))


def settle(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, old: Bounds, b: int) -> Bounds:
    """The bounds after the entries moved by `moved`, with `b` lower bounds kept, and the nearest entries."""
    upper = _floats(old.upper + moved[old.code], up=True)
    lower = np.hstack([old.lower[:, :-1] - moved[old.near], old.lower[:, -1:] - moved.max()])
    # each bound also holds for all entries behind it, so that they are in order
    lower = np.minimum.accumulate(_floats(lower, up=False)[:, ::-1], axis=1)[:, ::-1]
    near, lower = old.near[:, :b].copy(), np.hstack([lower[:, :b], lower[:, b : b + 1]])
    code, needed = old.code.copy(), (lower <= upper[:, None]).sum(axis=1)
    for n in range(1, b + 1):
        rows = np.flatnonzero(needed == n)
        if not len(rows):
            continue
        entries = np.hstack([code[rows, None], near[rows, :n]])
        apart = parts[rows, None, :] - book[entries]
        far = (apart * apart).sum(axis=2)
        order = np.lexsort((entries, far), axis=1)
        entries, roots = np.take_along_axis(entries, order, axis=1), np.sqrt(np.take_along_axis(far, order, axis=1).astype(float))
        code[rows], near[rows, :n] = entries[:, 0], entries[:, 1:]
        upper[rows], lower[rows, :n] = _floats(roots[:, 0], up=True), _floats(roots[:, 1:], up=False)
    rows = np.flatnonzero(needed > b)
    if len(rows):
        new = compare_with_all(parts[rows], book, b)
        code[rows], upper[rows], near[rows], lower[rows] = new.code, new.upper, new.near, new.lower
    return Bounds(code, upper, near, lower, needed)


def _matrix(lists: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), *shape)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()).cast(kind))


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, had: int, b: int) -> DataFrame:
    """`rows`, which hold `had` bounds a part, with the nearest entries of `books` and `b` new bounds;
    without `moved` all parts are compared with all entries."""
    count, entries, width = books.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ints = _matrix(batch["ints"], np.int64, count, width)
            if moved is None:
                new = [compare_with_all(ints[:, p], books[p], b) for p in range(count)]
            else:
                code, upper = _matrix(batch["code"], np.int64, count), _matrix(batch["upper"], np.float32, count)
                near, lower = _matrix(batch["near"], np.int64, count, had), _matrix(batch["lower"], np.float32, count, had + 1)
                new = [settle(ints[:, p], books[p], moved[p], Bounds(code[:, p], upper[:, p], near[:, p], lower[:, p], code[:, p]), b) for p in range(count)]
            kept = {"row": batch["row"], "ints": batch["ints"]}
            for name, kind in (("code", pa.int8()), ("upper", pa.float32()), ("near", pa.int8()), ("lower", pa.float32()), ("needed", pa.int8())):
                kept[name] = _lists(np.stack([getattr(n, name) for n in new], axis=1), kind)
            yield pa.record_batch(kept)

    return rows.mapInArrow(assigned, STATE.format(row=rows.schema["row"].dataType.simpleString()))


def _sums(state: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per entry the sum and the number of its parts; and how many parts needed 0, 1, 2... bounds."""
    count, entries, width = shape
    cells = count * entries * (width + 1)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needs = np.zeros((count * entries, width + 1), np.int64), np.zeros(entries + 2, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ints = _matrix(batch["ints"], np.int64, count, width)
            at = _matrix(batch["code"], np.int64, count) + np.arange(count) * entries
            np.add.at(sums, at.ravel(), np.concatenate([ints, np.ones((*at.shape, 1), np.int64)], axis=2).reshape(-1, width + 1))
            needs += np.bincount(_matrix(batch["needed"], np.int64, count).ravel(), minlength=entries + 2)
        values = np.concatenate([sums.ravel(), needs])
        filled = np.flatnonzero(values)
        yield pa.record_batch({"cell": filled, "value": values[filled]})

    total = np.zeros(cells + entries + 2, np.int64)
    for r in state.select("ints", "code", "needed").mapInArrow(added, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[r.cell] = r.value
    sums = total[:cells].reshape(count, entries, width + 1)
    return sums[..., :-1], sums[..., -1], total[cells:]


def compress_vectors(
    rows: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Compressed:
    """Codes of all vectors, with their id, the columns `keep`, `codes` and `error`, the sum of squared
    integer distances, and the codebooks.

    Component x counts as floor(scale * x). The first codebooks are the parts of the vectors with the
    `entries` smallest ids (ties by vector). Ties between entries go to the lower index; entries that no
    part chose stay. Vectors that are missing or hold missing or non-finite components are left out.
    Repeated rows give repeated results; rows without an id are coded, and start a codebook only
    when too few others do. An empty table gives an empty result and empty codebooks. Vectors of
    different lengths, of a length that `parts` doesn't divide, or with components too large for
    exact distances are an error. Columns that are not named are not read."""
    scratch = Scratch(rows.sparkSession)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ints = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("long", lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, F.col("long").cast("array<int>")).otherwise(F.raise_error(F.lit("a component is too large for exact distances")).cast("array<int>"))
    kept = rows.where(F.col(vector).isNotNull() & whole).select(F.struct(F.col(id), *keep).alias("row"), ints.alias("long"))
    state = scratch.save(kept.select("row", checked.alias("ints")))
    first = scratch.save(state.select(F.col("row")[id].alias("id"), "ints").orderBy(F.asc_nulls_last("id"), "ints").limit(entries)).collect()
    if not first:
        none = state.select("row.*", F.col("ints").alias("codes"), F.lit(0).cast("long").alias("error"))
        return Compressed(none, np.zeros((parts, 0, 0), np.int64))
    length = len(first[0].ints)
    if length % parts or not length or state.where(F.size("ints") != length).limit(1).count():
        raise ValueError(f"vectors must all have one length that {parts} divides")
    first.sort(key=lambda r: (r.id is None, r.id, r.ints))
    books = np.array([r.ints for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    b = had = min(max(1, entries // 4), len(first) - 1)
    moved = None
    for _ in range(rounds):
        before, state = state, scratch.save(_assign(state, books, moved, had, b))
        scratch.drop(before)
        had = b
        sums, counts, needs = _sums(state, books.shape)
        new = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2).astype(float))
        books = new
        served = np.cumsum(needs[: b + 1]) >= (1 - UNSERVED) * needs.sum()
        b = min(b, max(1, entries // 8, int(served.argmax()))) if served.any() else b
    state = scratch.save(_assign(state, books, moved, had, b))

    @F.arrow_udf("long")
    def error(ints: pa.Array, codes: pa.Array) -> pa.Array:
        code = _matrix(codes, np.int64, parts)
        apart = _matrix(ints, np.int64, parts, books.shape[2]) - books[np.arange(parts), code]
        return pa.array((apart * apart).sum(axis=(1, 2)))

    return Compressed(state.select("row.*", F.col("code").cast("array<int>").alias("codes"), error("ints", "code").alias("error")), books)
