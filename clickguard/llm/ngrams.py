"""An interpolated modified Kneser-Ney model, counted in Spark and mapped by the tasks that score.

Words are known by 64-bit hashes, and a word's number is its place among all sorted hashes.
An n-gram is known by the number of its context, all of it but the last word, and the number
of that word; its own number is its place among all n-grams of its length. The model lies in
a shared folder as sorted arrays, cut into parts by ranges of hashes or contexts. Tasks map
the files into memory and look n-grams up by binary search, so the model may be larger than
their memory. Counting shuffles sorted runs of counts, already summed within each task.
The sums of a context are stored only where many words follow it; others are added up from
its n-grams, which lie together. Counts take a byte each, and large ones an entry more.

Nothing stands before the start of a text, so its first words have shorter contexts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import mix, pieces, split_words
from clickguard.session import fresh_dir, materialize

#: The end of a text counts as a token; it also stands before the first word.
END = mix(np.array([0x454E44], np.uint64))[0]
PART_BYTES = 64 << 20
RUN_ENTRIES = 4_000_000
RUNS = "part int, keys binary, counts binary"
CHUNK = 1 << 20
#: A context that more words than this follow has its sums stored.
FEW = 8
#: The arrays of the model's files. ``large`` holds places and values of the counts that don't fit a byte.
TYPES = {"words": np.uint64, "word_counts": np.uint64, "keys": np.uint64, "counts": np.uint8, "large": np.int64, "ends": np.int64, "busy": np.int64, "totals": np.float64, "kinds": np.uint32}


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, each text followed by ``END``; where each text begins."""
    words = split_words(texts)
    out = np.full(len(words.hashes) + len(texts), END, np.uint64)
    out[np.arange(len(words.hashes)) + words.text] = words.hashes
    return out, words.first + np.arange(len(texts) + 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _run_rows(keys: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Sorted counts, cut at the edges of the parts and packed: keys as differences."""
    pack, rows = zstandard.ZstdCompressor(level=1), []
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            gaps = np.diff(keys[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
            rows.append((part, pack.compress(gaps.tobytes()), pack.compress(counts[a:b].astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["part", "keys", "counts"])


def _unpack(data: bytes) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view(np.uint64).ravel()


def _counted(keys_of: Callable[[pa.Array], np.ndarray], edges: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the keys of all texts of a task, in runs of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            texts = batch.column(0)
            for begin, stop in pieces(texts, 4 << 20):
                keys = keys_of(texts.slice(begin, stop - begin))
                held.append(_summed(keys, np.ones(len(keys), np.uint64)))
                if sum(len(k) for k, _ in held) > RUN_ENTRIES:
                    held = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
                    if len(held[0][0]) > RUN_ENTRIES // 2:
                        yield _run_rows(*held.pop(), edges)
        if held:
            yield _run_rows(*_summed(*map(np.concatenate, zip(*held, strict=True))), edges)

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The summed counts of each part; rows come sorted by part. Runs are summed as they come, so
    a part with a very frequent word takes memory for its distinct keys, not for all its runs."""
    part, held = None, []
    for batch in batches:
        for at, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != part and held:
                yield part, *_summed(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            part = at
            held.append((np.cumsum(_unpack(keys), dtype=np.uint64), _unpack(counts)))
            if sum(len(k) for k, _ in held[1:]) > max(RUN_ENTRIES, len(held[0][0])):
                held = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
    if held:
        yield part, *_summed(*map(np.concatenate, zip(*held, strict=True)))


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to new files below the folder and return their common name."""
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    name = f"{folder}/{uuid.uuid4().hex}"
    for kind, array in arrays.items():
        with files.open_output_stream(f"{root}/{name.rpartition('/')[2]}.{kind}") as out:
            out.write(np.ascontiguousarray(array))
    return name


def _mapped(name: str, kind: str, dtype: type) -> np.ndarray:
    """An array of the model. In a store that can't be mapped, it is read instead."""
    files, path = FileSystem.from_uri(f"{name}.{kind}")
    if not files.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with files.open_input_file(path) as data:
        return np.frombuffer(data.read(), dtype)


def _write_words(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, counts in _merged(batches):
            name = _save(folder, {"words": words, "word_counts": counts})
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "size": len(words), "total": int(counts.sum())}])

    return run


def _steps(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)])


def _packed(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as bytes; where one is 255, its place and value are in a list."""
    large = np.flatnonzero(counts >= 255)
    return {"counts": np.minimum(counts, 255).astype(np.uint8), "large": np.stack((large, counts[large].astype(np.int64)))}


def _sums(context: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """For each context that many words follow, its number, the sum of its counts, and how many
    are 1, 2 and more. Contexts are sorted."""
    first = np.flatnonzero(np.diff(context, prepend=-1))
    size = np.diff(np.append(first, len(context)))
    busy, group = context[first[size > FEW]], np.repeat(np.where(size > FEW, np.cumsum(size > FEW), 0), size)
    kinds = [np.bincount(group[x], minlength=len(busy) + 1)[1:] for x in (counts == 1, counts == 2, counts > 2)]
    return {"busy": busy, "totals": np.bincount(group, counts, len(busy) + 1)[1:], "kinds": np.stack(kinds, axis=1).astype(np.uint32)}


def _write_grams(folder: str, model: Model, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write the n-grams of a part, and count how many of them end with each shorter one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, counts in _merged(batches):
            ends = np.concatenate([model.ends(n, keys[k : k + CHUNK]) for k in range(0, len(keys), CHUNK)])
            arrays = {"keys": keys} | _packed(counts)
            if n == model.order:
                arrays |= _sums((keys >> model.shift).astype(np.int64), counts)
            elif n > 2:
                arrays["ends"] = ends
            name = _save(folder, arrays)
            rows = _run_rows(*_summed(ends.astype(np.uint64), np.ones(len(ends), np.uint64)), model.base(n - 1)[1:-1].astype(np.uint64))
            steps = ",".join(map(str, [len(keys), *_steps(counts)]))
            extra = [pa.array([name] + [None] * (len(rows) - 1), pa.string()), pa.array([part] * len(rows), pa.int32()), pa.array([steps] * len(rows), pa.string())]
            yield pa.RecordBatch.from_arrays([*rows.columns, *extra], [*rows.schema.names, "name", "own", "steps"])

    return run


def _write_continued(folder: str, model: Model, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write by how many different words each n-gram is preceded. Where a text begins, none can be, and the plain count stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers, counts in _merged(batches):
            base = model.base(n)
            seen = np.zeros(int(base[part + 1] - base[part]), np.int64)
            seen[numbers.astype(np.int64) - base[part]] = counts
            if n > 1:
                seen = np.where(seen > 0, seen, model.counts(n, part))
            arrays = _packed(seen)
            if n > 1:
                arrays |= _sums((model.array(n, part, "keys") >> model.shift).astype(np.int64), seen)
            steps = ",".join(map(str, [int(counts.sum()), *_steps(seen)]))
            yield pa.RecordBatch.from_pylist([{"part": part, "name": _save(folder, arrays), "steps": steps}])

    return run


def _discounts(steps: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by the estimates for modified Kneser-Ney."""
    one, two, three, four = (float(x) for x in steps)
    if not (one and two and three):
        return np.array([0, 0.5, 0.75, 0.9])
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass
class Level:
    """The n-grams of one length: where the contexts and the numbers of each part begin, and the
    names of its files. Level 1, the words, has no contexts."""

    contexts: np.ndarray
    base: np.ndarray
    grams: list[str | None]
    seen: list[str | None]
    discounts: np.ndarray | None = None


@dataclass
class Model:
    """``levels`` by the length of their n-grams. ``bits``: of the hash, to tell the part of a word."""

    order: int
    bits: int
    total: int
    levels: dict[int, Level]
    pair_types: int = 0
    left_over: float = 1.0
    open: dict[tuple[int, int, str], np.ndarray] = field(default_factory=dict)

    @property
    def vocabulary(self) -> int:
        return int(self.base(1)[-1])

    @property
    def shift(self) -> np.uint64:
        """Bits of a word's number in a key; with all of them set, it is no word."""
        return np.uint64(self.vocabulary.bit_length())

    def base(self, n: int) -> np.ndarray:
        return self.levels[n].base

    def array(self, n: int, part: int, kind: str) -> np.ndarray:
        if (n, part, kind) not in self.open:
            level = self.levels[n]
            late = kind in ("counts", "large", "busy", "totals", "kinds") and level.seen[part]
            name = level.seen[part] if late else level.grams[part]
            self.open[n, part, kind] = _mapped(name, kind, TYPES[kind]) if name else np.zeros(0, TYPES[kind])
        return self.open[n, part, kind]

    def counts(self, n: int, part: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The counts at some places of a part: for the longest n-grams how often they occur, for
        others by how many different words they are preceded."""
        found = self.array(n, part, "counts")[at].astype(np.int64)
        places, values = self.array(n, part, "large").reshape(2, -1)
        full = found == 255
        if full.any():
            found[full] = values[np.searchsorted(places, np.arange(len(found))[full] if isinstance(at, slice) else at[full])]
        return found

    def followed(self, n: int, part: int, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted contexts, the sum of the counts of what follows, and how many are 1, 2 and more."""
        own, back = np.unique(context, return_inverse=True)
        total, kinds = np.zeros(len(own)), np.zeros((len(own), 3))
        busy, keys = self.array(n, part, "busy"), self.array(n, part, "keys")
        place = np.searchsorted(busy, own)
        stored = place < len(busy)
        stored[stored] = busy[place[stored]] == own[stored]
        total[stored] = self.array(n, part, "totals")[place[stored]]
        kinds[stored] = self.array(n, part, "kinds").reshape(-1, 3)[place[stored]]
        few = np.flatnonzero(~stored)
        start = np.searchsorted(keys, own[few].astype(np.uint64) << self.shift)
        for k in range(FEW):
            inside = start + k < len(keys)
            few, start = few[inside], start[inside]
            inside = (keys[start + k] >> self.shift).astype(np.int64) == own[few]
            few, start = few[inside], start[inside]
            if not len(few):
                break
            count = self.counts(n, part, start + k)
            total[few] += count
            kinds[few, np.minimum(count, 3) - 1] += 1
        return total[back], kinds[back]

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of the sorted hashes; -1 and 0 for unknown words."""
        number, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for part, where in _spread(hashes, part_edges(self.bits)):
            known = self.array(1, part, "words")
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[where]), len(known) - 1)
                same = known[at] == hashes[where]
                number[where][same] = at[same] + self.base(1)[part]
                count[where][same] = self.array(1, part, "word_counts")[at[same]]
        return number, count

    def word_chance(self, numbers: np.ndarray) -> np.ndarray:
        """The chance of words without context, by how many different words each follows; -1 is an unknown word."""
        seen, order = np.zeros(len(numbers)), np.argsort(numbers, kind="stable")
        order = order[np.searchsorted(numbers[order], 0) :]
        for part, where in _spread(numbers[order], self.base(1)[1:-1]):
            seen[order[where]] = self.counts(1, part, numbers[order[where]] - self.base(1)[part])
        taken = self.levels[1].discounts[np.minimum(seen, 3).astype(int)]
        return (seen - taken) / max(1, self.pair_types) + self.left_over / (self.vocabulary + 1)

    def look_up(self, n: int, context: np.ndarray, words: np.ndarray, lower: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The numbers of n-grams, -1 if unseen; and the chance of each word after its context,
        if ``lower`` gives that after a context shorter by one word."""
        level, number, chance = self.levels[n], np.full(len(words), -1, np.int64), None if lower is None else lower.copy()
        at = np.flatnonzero(context >= 0)
        keys = (context[at].astype(np.uint64) << self.shift) | (words[at].astype(np.uint64) & ((np.uint64(1) << self.shift) - np.uint64(1)))
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        for part, where in _spread(keys, level.contexts[1:-1].astype(np.uint64) << self.shift):
            known, own = self.array(n, part, "keys"), at[where]
            if not len(known):
                continue
            place = np.minimum(np.searchsorted(known, keys[where]), len(known) - 1)
            same = known[place] == keys[where]
            number[own] = np.where(same, place + level.base[part], -1)
            if chance is None:
                continue
            count = np.where(same, self.counts(n, part, place), 0)
            total, kinds = self.followed(n, part, context[own])
            free = kinds @ level.discounts[1:]
            share = (count - level.discounts[np.minimum(count, 3).astype(int)] + free * lower[own]) / np.maximum(total, 1)
            chance[own] = np.where(total > 0, share, lower[own])
        return number, chance

    def ends(self, n: int, keys: np.ndarray) -> np.ndarray:
        """For sorted keys of n-grams, the number of each without its first word."""
        context, words = (keys >> self.shift).astype(np.int64), (keys & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.int64)
        if n == 2:
            return words
        rest = np.zeros(len(keys), np.int64)
        for part, where in _spread(context, self.base(n - 1)[1:-1]):
            row = context[where] - self.base(n - 1)[part]
            rest[where] = self.array(n - 1, part, "keys")[row] & ((np.uint64(1) << self.shift) - np.uint64(1)) if n == 3 else self.array(n - 1, part, "ends")[row]
        return self.look_up(n - 1, rest, words)[0]


def _spread(values: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The slice of sorted values in each part."""
    cuts = np.searchsorted(values, edges)
    yield from ((part, slice(a, b)) for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(values)], strict=True)) if b > a)


def part_edges(bits: int) -> np.ndarray:
    return np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)


def _longer(number: np.ndarray, first: np.ndarray) -> np.ndarray:
    """From the number of the n-gram that ends at each token, the context of the next token."""
    context = np.concatenate(([-1], number[:-1]))
    context[first[:-1]] = -1
    return context


def _grams(model: Model, n: int) -> Callable[[pa.Array], np.ndarray]:
    """The keys of all n-grams of some texts."""

    def run(texts: pa.Array) -> np.ndarray:
        tokens, first = _tokens(texts)
        known, back = np.unique(np.append(tokens, END), return_inverse=True)
        words = model.numbers(known)[0][back]
        context, words = np.concatenate((words[-1:], words[:-2])), words[:-1]
        for shorter in range(2, n):
            context = _longer(model.look_up(shorter, context, words)[0], first)
        at = context >= 0
        return (context[at].astype(np.uint64) << model.shift) | words[at].astype(np.uint64)

    return run


def train(texts: DataFrame, order: int = 3) -> Model:
    """Count and write the model of a column ``text``: a word's chance depends on up to
    ``order`` - 1 words before it. Null texts count as empty.

    A vocabulary of 2^32 words or more is refused, and so are n-grams too many for 64-bit keys."""
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark, folder = texts.sparkSession, fresh_dir(texts.sparkSession, "ngrams")
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // PART_BYTES).bit_length()
    merged = lambda runs, parts: runs.repartition(parts, "part").sortWithinPartitions("part")

    runs = texts.mapInArrow(_counted(lambda x: _tokens(x)[0], part_edges(bits)), RUNS)
    words = materialize(merged(runs, 1 << bits).mapInArrow(_write_words(folder), "part long, name string, size long, total long"), "words").collect()
    sizes, names = [0] * (1 << bits), [None] * (1 << bits)
    for r in words:
        sizes[r.part], names[r.part] = r.size, r.name
    begins = lambda sizes: np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    model = Model(order, bits, sum(r.total for r in words), {1: Level(np.zeros(0, np.int64), begins(sizes), names, [None] * len(names))})
    if model.vocabulary >= 1 << 32:
        raise ValueError("the vocabulary is too large for 32-bit word numbers")

    for n in range(2, order + 1):
        contexts, parts = int(model.base(n - 1)[-1]), (n - 1) << bits
        if contexts.bit_length() + int(model.shift) > 64:
            raise ValueError(f"too many different contexts of {n - 1} words for 64-bit keys")
        level = Level(np.arange(parts + 1) * contexts // parts, np.zeros(parts + 1, np.int64), [None] * parts, [None] * parts)
        model.levels[n] = level
        runs = texts.mapInArrow(_counted(_grams(model, n), level.contexts[1:-1].astype(np.uint64) << model.shift), RUNS)
        grams = merged(runs, parts).mapInArrow(_write_grams(folder, model, n), f"{RUNS}, name string, own int, steps string")
        grams = materialize(grams, f"grams-{n}")
        sizes, steps = [0] * parts, np.zeros(5)
        for r in grams.where("name is not null").select("own", "name", "steps").collect():
            found = np.array([int(x) for x in r.steps.split(",")])
            level.grams[r.own], sizes[r.own], steps = r.name, found[0], steps + found
        level.base, level.discounts = begins(sizes), _discounts(steps[1:])
        if not steps[0]:
            continue

        # A count of 0 for each part that has n-grams, because in some all may begin a text.
        below = model.levels[n - 1]
        filled = below.base[:-1][np.diff(below.base) > 0].astype(np.uint64)
        none = _run_rows(filled, np.zeros(len(filled), np.uint64), below.base[1:-1].astype(np.uint64))
        runs = grams.select("part", "keys", "counts").unionAll(spark.createDataFrame([tuple(r.values()) for r in none.to_pylist()], RUNS))
        seen = merged(runs, len(below.seen)).mapInArrow(_write_continued(folder, model, n - 1), "part long, name string, steps string")
        steps = np.zeros(5)
        for r in materialize(seen, f"seen-{n - 1}").collect():
            below.seen[r.part], steps = r.name, steps + [int(x) for x in r.steps.split(",")]
        below.discounts = _discounts(steps[1:])
        if n == 2:
            model.pair_types = int(steps[0])
            kinds = [*steps[1:3], model.vocabulary - steps[1] - steps[2]]
            model.left_over = float(np.dot(kinds, below.discounts[1:]) / model.pair_types)
    if model.levels[1].discounts is None:
        model.levels[1].discounts = _discounts(np.zeros(4))
    return model


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
            for begin, stop in pieces(batch.column(-1), 2 << 20):
                tokens, first = _tokens(batch.column(-1).slice(begin, stop - begin))
                known, back = np.unique(np.append(tokens, END), return_inverse=True)
                number, count = model.numbers(known)
                words = number[back[:-1]]
                chance = model.word_chance(number)[back[:-1]]
                context = np.concatenate((number[back[-1:]], words[:-1]))
                for n in range(2, model.order + 1):
                    found, chance = model.look_up(n, context, words, chance)
                    context = _longer(found, first)
                count = count[back[:-1]]
                base = np.log10((count + 1) / (model.total + model.vocabulary + 1))
                starts = first[:-1]
                for column, values in zip(columns[1:], (count > 0, base, np.log10(chance)), strict=True):
                    column.append(np.add.reduceat(values, starts, dtype=column[0].dtype))
                columns[0].append(np.diff(first))
            found = [pa.array(np.concatenate(x)) for x in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "n_tokens", "n_known", "base_score", "score"])

    return run


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` but ``text``, with its log10 probabilities: ``base_score`` by word
    counts with one added, ``score`` by the model; ``n_tokens`` with the end of the text, and
    ``n_known``, those seen in training. Perplexity is ``10 ** (-score / n_tokens)``.
    Null texts count as empty. Columns of these names are replaced."""
    own = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    rows = docs.select(*own, F.coalesce("text", F.lit("")).alias("text"))
    schema = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_score(model), f"{schema}n_tokens long, n_known long, base_score double, score double")
