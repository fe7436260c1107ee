"""Short codes for vectors: each is cut into parts, and a part is stored as the number of the
nearest entry in a codebook for its place.

Codebooks are fitted to all rows by k-means with adaptive distance bounds. A round stores
for every part its closest entries, in order, with lower bounds of the distances beyond each of
them; the last bound holds for all entries that are not listed. When the entries have moved,
bounds are lowered by how far, and the next round measures only what they leave open:

- nothing, if the entry of a part is still nearer than the first bound,
- the listed entries, if it is nearer than the last bound,
- all entries otherwise.

Open cases are decided by exact whole-number distances. Lists start with a quarter of the
entries, and each batch shortens them to the length that nearly all of its parts made use of.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.vectors import components, whole_vectors
from clickguard.session import materialize

#: Stored bounds are whole multiples of 1 / GRAIN, rounded down.
GRAIN = 8
#: Share of parts whose use decides how long the lists stay.
MOST = 0.99
_FAR = np.iinfo(np.int32).max


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number ``parts`` (n, length) to ``entries`` (k, length)."""
    return (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)


def _down(squares: np.ndarray) -> np.ndarray:
    """Distances as stored bounds: never above the true value."""
    return np.minimum(np.floor(np.sqrt(squares.astype(float)) * GRAIN * (1 - 1e-12)), _FAR).astype(np.int64)


def closest(parts: np.ndarray, entries: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``length`` closest entries of each part in order (ties: the lower number first), for
    each of them a bound of all that follow, and the squared distance to the first."""
    squares = distances(parts, entries)
    order = np.argsort(squares, axis=1, kind="stable")[:, : length + 1]
    bounds = _down(np.take_along_axis(squares, order[:, 1:], 1))
    if len(entries) <= length:
        bounds = np.hstack((bounds, np.full((len(parts), 1), _FAR)))
    return order[:, :length], bounds, squares[np.arange(len(parts)), order[:, 0]]


def reassign(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, listed: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``closest`` returns for entries that ``moved`` since ``listed`` and ``bounds`` were found,
    and how many bounds of each part left its entry open. Shorter lists end in -1."""
    steps = np.ceil(moved * GRAIN + 1e-6).astype(np.int64)
    steps = np.append(steps, steps.max())
    fall = np.hstack((steps[listed[:, 1:]], np.full((len(parts), 1), steps[-1])))
    bounds = np.where(bounds == _FAR, _FAR, bounds - fall)
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    own = ((parts - entries[listed[:, 0]]) ** 2).sum(axis=1)
    open_bounds = (bounds <= (np.sqrt(own.astype(float)) * GRAIN * (1 + 1e-12))[:, None]).sum(axis=1)
    listed, length = listed.copy(), listed.shape[1]

    near = np.flatnonzero((open_bounds > 0) & (open_bounds < length))
    if len(near):
        among = listed[near]
        squares = np.where(among < 0, np.iinfo(np.int64).max, ((parts[near, None] - entries[among]) ** 2).sum(axis=2))
        order = np.lexsort((among, squares))
        squares = np.take_along_axis(squares, order, 1)
        listed[near], own[near] = np.take_along_axis(among, order, 1), squares[:, 0]
        last = bounds[near, -1:]
        bounds[near] = np.hstack((np.minimum(_down(squares[:, 1:]), last), last))
    far = np.flatnonzero(open_bounds == length)
    if len(far):
        listed[far], bounds[far], own[far] = closest(parts[far], entries, length)
    return listed, bounds, own, open_bounds


def _lists(column: pa.Array, places: int, fill: int | None = None) -> np.ndarray:
    """Numbers of each row as (row, place, position). Rows with fewer are filled up with ``fill``,
    or with the last number of the place."""
    flat, first = components(column)
    lengths = np.diff(first) // places
    out = np.zeros((len(lengths), places, lengths.max(initial=1)), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        out[rows, :, :length] = flat[first[rows, None] + np.arange(places * length)].reshape(len(rows), places, length)
        out[rows, :, length:] = out[rows, :, length - 1 : length] if fill is None else fill
    return out


def _parts(column: pa.Array, places: int, width: int) -> np.ndarray:
    """Vectors as (row, place, component), filled up with zeros."""
    vectors = _lists(column, 1, 0)[:, 0]
    return np.pad(vectors, ((0, 0), (0, places * width - vectors.shape[1]))).reshape(-1, places, width)


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _assignment(books: np.ndarray, moved: np.ndarray | None, final: bool) -> Step:
    """A round over all rows. ``moved`` tells how far each entry went since the stored bounds; it is
    null in the first round. The ``final`` one keeps only the nearest entries."""
    places, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _parts(batch["vector"], places, width)
            errors, found, used = np.zeros(len(parts), np.int64), [], max(1, size // 4)
            if moved is not None:
                listed, bounds, used = _lists(batch["listed"], places, -1), _lists(batch["bounds"], places), 1
            for place in range(places):
                if moved is None:
                    near, limits, own = closest(parts[:, place], books[place], used)
                else:
                    near, limits, own, needed = reassign(parts[:, place], books[place], moved[place], listed[:, place], bounds[:, place])
                    used = max(used, 1 + int(np.quantile(needed, MOST)))
                errors += own
                found.append((near, limits))
            keep = 1 if final else used
            columns = [_rows_of(np.stack([x[i][:, :keep] for x in found], axis=1).reshape(len(parts), -1)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["kept"], batch["vector"], *columns, pa.array(errors)],
                ["vec_id", "kept", "vector", "listed", "bounds", "error"],
            )

    return run


def _rows_of(numbers: np.ndarray) -> pa.Array:
    """A list column of the rows of a table of numbers."""
    offsets = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers.reshape(-1).astype(np.int32)))


def _totals(places: int, size: int, width: int) -> Step:
    """Sum and count of the parts of each entry, one set for a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((places, width, size), np.int64), np.zeros((places, size), np.int64)
        for batch in batches:
            parts, code = _parts(batch["vector"], places, width), _lists(batch["listed"], places, -1)[:, :, 0]
            for place in range(places):
                counts[place] += np.bincount(code[:, place], minlength=size)
                for i in range(width):
                    # Sums of a batch stay below 2 ** 53, where floats are exact.
                    sums[place, i] += np.bincount(code[:, place], parts[:, place, i], size).astype(np.int64)
        numbers = np.concatenate((sums.reshape(-1), counts.reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(numbers)], ["at", "number"])

    return run


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of its parts, rounded down."""
    places, size, width = books.shape
    totals = state.select("vector", "listed").mapInArrow(_totals(places, size, width), "at long, number long")
    table = totals.groupBy("at").agg(F.sum("number").alias("number")).toArrow()
    numbers = np.zeros(places * size * (width + 1), np.int64)
    numbers[table["at"].to_numpy()] = table["number"].to_numpy()
    sums, counts = np.split(numbers, [places * size * width])
    sums, counts = sums.reshape(places, width, size).transpose(0, 2, 1), counts.reshape(places, size, 1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def part_codes(
    rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = (), places: int = 16, entries: int = 64,
    rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (place, entry, component).

    Returns ``vec_id``, ``kept`` (a struct of the columns in ``keep``), ``code`` (the entry at each
    place) and ``error`` (the squared distance of the vector to its entries). Components count as
    ``floor(scale * x)``. The codebooks start as the parts of the first vectors by ``vec_id``; each
    of the ``rounds`` assigns all parts to their nearest entry, the lower number on ties, and moves the
    entries to the means, rounded down. Entries without a part stay.

    Rows whose vector is null or holds a null or non-finite component are left out. Vectors of
    different lengths, or of a length that ``places`` doesn't divide, are filled up with zeros. Rows
    without an id take part and come last by id. Repeated rows count each time. With fewer vectors
    than ``entries`` the codebooks are smaller, and without any the result is empty.
    """
    kept = F.struct(*keep) if keep else F.struct(F.lit(None).cast("int").alias("none"))
    whole = whole_vectors(rows.select("vec_id", kept.alias("kept"), F.col(vector).alias("vector")), "vector", scale)
    state = materialize(whole, "vectors")
    width = -(-max(1, state.agg(F.max(F.size("vector"))).first()[0] or 0) // places)
    first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()["vector"]
    books = _parts(first.combine_chunks(), places, width).transpose(1, 0, 2)
    schema = f"vec_id long, kept {state.schema['kept'].dataType.simpleString()}, vector array<int>, listed array<int>, bounds array<int>, error long"
    moved = None
    for turn in range(rounds + 1 if books.shape[1] else 0):
        state = materialize(state.mapInArrow(_assignment(books, moved, turn == rounds), schema), "assigned")
        if turn < rounds:
            means = _means(state, books)
            moved = np.sqrt(((means - books) ** 2).sum(axis=2).astype(float))
            books = means
    if not books.shape[1]:
        state = state.select("*", F.array().cast("array<int>").alias("listed"), F.lit(0).cast("long").alias("error"))
    return state.select("vec_id", "kept", F.col("listed").alias("code"), "error"), books
