"""Removing long byte strings that occur more than once in the corpus.

Every string of ``LENGTH`` bytes holds a sampled place: the one whose next ``SEED`` bytes have the
smallest digest. Equal strings sample the same place, so only places whose seed recurs can lie
in a repeat. The suffixes at those places form a sparse suffix array, one bucket a seed.
In each bucket the sorted suffixes are scanned with a stack for the intervals that share a
prefix; how far an interval's members also agree to the left gives the maximal repeats, with
all their occurrences. Places whose whole surroundings recur, as in copied documents, are
settled by counting and meet the others through one of them only. A passage that very many
documents share in ever new surroundings would make one bucket too large for a task: there the
strings around each place are counted instead, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from insightframe.llm.shingles import BASE, GOLDEN, _powers, mix
from insightframe.session import materialize, materialize_alone

LENGTH = 200  # bytes from which a repeat counts
SEED = 40
REACH = LENGTH - SEED  # how far before its sampled place a repeated string can begin
CROWD = 50_000  # suffixes of one seed that one task sorts and scans; larger buckets are counted
ROW = ["row", "check"]  # together 96 bits that tell rows apart


class Sampler:
    """Sampled places of a text with digests of their seed and of all that surrounds them."""

    def __init__(self):
        import numpy as np

        self.values = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
        self.grow(1 << 16)

    def grow(self, size: int) -> None:
        self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)

    def places(self, text: bytes):
        """Columns seed, surroundings, place, bytes before and bytes after it (up to a repeat's reach)."""
        import numpy as np

        data = np.frombuffer(text, np.uint8)
        n = len(data)
        if n < LENGTH:
            return None
        if n >= len(self.up):
            self.grow(2 * n)
        before = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=before[1:])
        seeds = mix((before[SEED:] - before[: n - SEED + 1]) * self.down[: n - SEED + 1])
        ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
        at = np.unique(_window_minima(ranked, REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start, end = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, n)
        around = mix((before[end] - before[start]) * self.down[start] + mix(((end - at) * 1000 + at - start).astype(np.uint64)))
        return seeds[at].view(np.int64), around.view(np.int64), at, at - start, end - at


def _window_minima(values, width: int):
    """The minimum of every ``width`` neighbouring values: each window is the end of one block
    and the start of the next."""
    import numpy as np

    n = len(values)
    blocks = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(since[: n - width + 1], upto[width - 1 : n])


def sampled_places(rows: DataFrame) -> DataFrame:
    def run(batches):
        import numpy as np
        import pyarrow as pa

        sampler = Sampler()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = [(row, places) for row, x in enumerate(part.column(1)) if (places := sampler.places(x.as_buffer() or b"")) is not None]
                if found:
                    rows = np.repeat([row for row, _ in found], [len(places[0]) for _, places in found])
                    columns = [np.concatenate(column) for column in zip(*(places for _, places in found), strict=True)]
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.int16())
                    keys = [part.column(i).take(pa.array(rows)) for i in (0, 2)]
                    yield pa.RecordBatch.from_arrays(
                        [*keys, *(pa.array(c).cast(k) for c, k in zip(columns, kinds, strict=True))],
                        names=["row", "check", "seed", "around", "place", "left", "right"],
                    )

    return rows.select("row", "text", "check").mapInArrow(run, "row long, check int, seed long, around long, place int, left short, right short")


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, last, shared prefix) of every group of sorted suffixes with a common prefix longer
    than that of any larger group. ``shared[i]`` is what suffix ``i`` has in common with ``i - 1``."""
    stack = [(0, 0)]  # (prefix, first)
    for i in range(1, len(shared) + 1):
        prefix, first = shared[i] if i < len(shared) else 0, i - 1
        while stack[-1][0] > prefix:
            depth, first = stack.pop()
            yield first, i - 1, depth
        if stack[-1][0] < prefix:
            stack.append((prefix, first))


def repeated_reach(lefts: list[bytes], rights: list[bytes]) -> list[tuple[int, int]]:
    """How far each occurrence of a seed lies in repeats of ``LENGTH`` bytes or more: bytes before and
    after its place, or (0, 0). ``lefts`` run backwards from the place."""
    order = sorted(range(len(rights)), key=rights.__getitem__)
    shared = [0, *(common(rights[a], rights[b]) for a, b in zip(order, order[1:], strict=False))]
    backwards = {member: rank for rank, member in enumerate(sorted(range(len(lefts)), key=lefts.__getitem__))}
    reach = [(0, 0)] * len(rights)
    for first, last, after in intervals(shared):
        members = sorted(order[first : last + 1], key=backwards.__getitem__)
        agree = [0, *(common(lefts[a], lefts[b]) for a, b in zip(members, members[1:], strict=False)), 0]
        for i, member in enumerate(members):
            before = max(agree[i], agree[i + 1])
            if before + after >= LENGTH:
                reach[member] = max(reach[member][0], before), max(reach[member][1], after)
    return reach


def repeated_spans(rows: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``row``, ``check`` and ``spans`` (start, end) of all bytes inside repeated strings, for rows that have any.

    ``rows`` has ``row`` and ``check``, a long and an int that together are unique, and ``text`` as
    binary. Seeds with more than ``crowd`` different surroundings are counted instead of scanned, with
    the same result."""
    places = sampled_places(rows)
    recurring = materialize(places.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "recurring_seeds")
    places = materialize(places.join(recurring, "seed"), "recurring_places")

    kinds = places.groupBy("seed", "around").agg(F.count("*").alias("copies"), F.min(F.struct(*ROW, "place")).alias("one"))
    kinds = materialize(kinds, "surroundings")
    whole = places.join(kinds.where("copies > 1").select("seed", "around"), ["seed", "around"]).where(F.col("left") + F.col("right") >= LENGTH)
    whole = whole.select(*ROW, (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end"))

    several = materialize(kinds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "shared_seeds")

    def suffixes(seeds: DataFrame) -> DataFrame:
        asked = kinds.join(seeds.select("seed"), "seed").select("one.*", "seed", (F.col("copies") == 1).alias("open"))
        asked = asked.groupBy(*ROW).agg(F.collect_list(F.struct("place", "seed", "open")).alias("asked"))
        return _suffixes(rows.join(materialize(asked, "suffix_places"), ROW))

    scanned = suffixes(several.where(F.col("n") <= crowd)).repartition("seed").sortWithinPartitions("seed")
    spans = whole.union(scanned.mapInArrow(_scan, "row long, check int, start int, end int"))
    crowded = several.where(F.col("n") > crowd)
    if not crowded.isEmpty():
        spans = spans.union(_counted_spans(materialize(suffixes(crowded), "crowded_suffixes")))
    return spans.groupBy(*ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _suffixes(rows: DataFrame) -> DataFrame:
    """The bytes before (backwards) and after each asked place."""

    def run(batches):
        import pyarrow as pa

        schema = pa.schema(
            [("seed", pa.int64()), ("row", pa.int64()), ("check", pa.int32()), ("place", pa.int32()), ("open", pa.bool_()), ("before", pa.binary()), ("after", pa.binary())]
        )
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, out = batch.slice(first, 500), []
                for row, check, text, asked in zip(*part.columns, strict=True):
                    row, check, text = row.as_py(), check.as_py(), text.as_py()
                    for x in asked.as_py():
                        at = x["place"]
                        out.append((x["seed"], row, check, at, x["open"], text[max(0, at - REACH) : at][::-1], text[at : at + LENGTH]))
                yield from pa.table(list(map(list, zip(*out, strict=True))), schema=schema).to_batches()

    return rows.select(*ROW, "text", "asked").mapInArrow(run, "seed long, row long, check int, place int, open boolean, before binary, after binary")


def _scan(batches):
    """Scans the suffixes of each seed, which arrive one after the other."""
    import pyarrow as pa

    def suffixes():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def found():
        from itertools import groupby

        for _, group in groupby(suffixes(), key=lambda x: x[0]):
            _, rows, checks, places, open_, lefts, rights = zip(*group, strict=True)
            for row, check, place, wanted, (before, after) in zip(rows, checks, places, open_, repeated_reach(lefts, rights), strict=True):
                if wanted and after:
                    yield row, check, place - before, place + after

    from itertools import batched

    schema = pa.schema([("row", pa.int64()), ("check", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    for part in batched(found(), 10_000):
        yield from pa.table(list(map(list, zip(*part, strict=True))), schema=schema).to_batches()


def _counted_spans(suffixes: DataFrame) -> DataFrame:
    """From the first to the last of the ``LENGTH``-byte strings around each open place that recur.

    Equal strings sample the same place, so each is counted together with its start before that."""
    string = ["seed", "start", "high", "low"]
    strings = _strings_around(suffixes)
    recurring = materialize(strings.groupBy(*string).agg(F.count("*").alias("n")).where("n > 1").select(*string), "recurring_strings")
    found = strings.where("open").join(recurring, string).groupBy(*ROW, "place").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    return found.select(*ROW, (F.col("place") + F.col("first")).alias("start"), (F.col("place") + F.col("last") + LENGTH).alias("end"))


def _strings_around(suffixes: DataFrame) -> DataFrame:
    """A 128-bit digest of every ``LENGTH``-byte string that holds a place and its seed, one row each."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        size = 1000 * (REACH + LENGTH)
        up, down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        tables = [mix(np.arange(first, first + 256, dtype=np.uint64) * GOLDEN) for first in (1, 1001)]
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                lefts, rights = (part.column(name).to_pylist() for name in ("before", "after"))
                data = np.frombuffer(b"".join(a[::-1] + b for a, b in zip(lefts, rights, strict=True)), np.uint8)
                if len(data) < LENGTH:
                    continue
                sizes = np.array([len(a) + len(b) for a, b in zip(lefts, rights, strict=True)])
                owner = np.repeat(np.arange(len(sizes)), sizes)
                at = np.flatnonzero(owner[: len(data) - LENGTH + 1] == owner[LENGTH - 1 :])
                owner, digests = owner[at], []
                for values in tables:
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)])])
                    digests.append(pa.array(mix((sums[at + LENGTH] - sums[at]) * down[at]).view(np.int64)))
                place = np.cumsum(sizes) - sizes + np.array([len(a) for a in lefts])
                known = [part.column(name).take(pa.array(owner)) for name in ("seed", *ROW, "place", "open")]
                columns = [*known, pa.array((at - place[owner]).astype(np.int32)), *digests]
                yield pa.RecordBatch.from_arrays(columns, names=["seed", *ROW, "place", "open", "start", "high", "low"])

    return suffixes.mapInArrow(run, "seed long, row long, check int, place int, open boolean, start int, high long, low long")


def _whole_characters(text: bytes, gone):
    """``gone`` (a flag for each byte of a UTF-8 text) with all bytes of the characters it touches."""
    import numpy as np

    starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(starts, append=len(text)))


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = (), whole_characters: bool = False, crowd: int = CROWD
) -> DataFrame:
    """Removes every byte that lies in a 200-byte string which also starts anywhere else.

    One row a row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_bytes``, and the columns named in ``carry`` as they are in the struct ``carried``. Repeats
    are judged on the input: all occurrences go, also those in one text and overlapping ones,
    but no string spans two texts. NULL counts as an empty text. Rows that repeat whole are copies
    of each other; ids may repeat or be NULL. With ``whole_characters``, which needs valid UTF-8, the
    rest of a character that a cut would split goes too. Other columns are not read.
    """
    text = F.coalesce(text_column, F.lit("")).cast("binary")
    carried = F.struct(F.col(id_column).alias("_id"), *carry).alias("carried")
    rows = docs.select(F.xxhash64(id_column, text).alias("row"), F.hash(id_column, text).alias("check"), text.alias("text"), carried)
    spans = materialize_alone(lambda: repeated_spans(rows.select(*ROW, "text"), crowd), "repeated_spans")

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, out = batch.slice(first, 500), []
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    text, steps = text.as_py(), np.zeros(len(text.as_py()) + 1, np.int32)
                    for span in spans.as_py() or ():
                        steps[span["start"]] += 1
                        steps[span["end"]] -= 1
                    gone = np.cumsum(steps[:-1]) > 0
                    if whole_characters and gone.any():
                        gone = _whole_characters(text, gone)
                    runs = int((np.diff(gone, prepend=False) & gone).sum()) if len(gone) else 0
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
                    out.append((len(text), len(text) - len(kept), runs, kept))
                sizes, removed, runs, kept = zip(*out, strict=True)
                columns = [part.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["carried", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    joined = rows.join(spans, ROW, "left").select("carried", "text", "spans")
    numbers = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    result = joined.mapInArrow(run, StructType([joined.schema["carried"], *numbers, StructField("kept_bytes", BinaryType())]))
    return result.select(F.col("carried._id").alias(id_column), *result.columns[1:], *(["carried"] if carry else []))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` counted anew.

    Where a cut splits a character, its remaining bytes go too; texts without a cut stay as they are.
    NULL texts become empty, and bytes that are no UTF-8 become U+FFFD."""
    others = tuple(name for name in docs.columns if name not in ("text", "n_chars"))
    removed = remove_repeats(docs.withColumn("text", F.make_valid_utf8("text")), carry=others, whole_characters=True)
    texts = removed.withColumn("text", F.col("kept_bytes").cast("string"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return texts.select(*(new.get(name, F.col("carried")[name]).alias(name) for name in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes repeated passages from all documents; returns sizes and a digest of what is left."""
    removed = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
