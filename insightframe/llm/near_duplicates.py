"""Groups of near-duplicate documents by SuperMinHash signatures, banding and exact checks.

Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
least 0.75; groups are the connected components of all links. Signatures only propose pairs,
and every link is confirmed on the full sets.

Groups of thousands of copies don't turn into all their pairs. Documents with equal sets count
once. In each band bucket, members are first held against its most central document, which
joins most of a group at once. What is still apart after that, and only that, is compared with
the other members of its buckets, inside tasks of bounded size that return links alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.llm.components import connected_components
from insightframe.llm.shingles import GOLDEN, mix, shingle_sets, signatures
from insightframe.session import materialize, materialize_alone

SLOTS = 128
ROWS = 4  # slots in a band: 32 bands miss one in 200,000 pairs of similarity 0.75
LIKELY = 72  # equal slots from which a pair is checked: 0.75 gives 96, and fewer than 72 one time in 10**9
SIMILAR = (75, 100)
CELL = 1000  # documents on each side of one exact comparison in a crowded bucket


def signature_table(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``signature`` and ``buckets``."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64))
        bands = np.arange(SLOTS // ROWS, dtype=np.uint64) * GOLDEN
        for batch in batches:
            for part in _slices(batch, 2000):
                sets = list(shingle_sets(x.as_py() for x in part.column(1)))
                found = signatures(sets, SLOTS)
                buckets = mix((found.reshape(len(sets), -1, ROWS) * factors).sum(axis=2, dtype=np.uint64) + bands).astype(np.int64)
                short = (mix(found) & np.uint64(0xFFFF)).astype("<u2")
                keys = [np.array([mix(s).sum(dtype=np.uint64), mix(s ^ GOLDEN).sum(dtype=np.uint64)], np.uint64).tobytes() for s in sets]
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                    pa.array(list(buckets), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_key", "signature", "buckets"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_key binary, signature binary, buckets array<long>")


def _slices(batch, rows: int):
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a row of ``docs``: the id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the row's group, its own if it has no near duplicate;
    ``kept`` marks the row with that id. Words are what lies between ASCII white space, with A to
    Z in lower case. Texts of fewer than five words are one shingle; NULL and empty texts have
    none and no links. Rows that share an id count as linked; rows without an id are kept and
    stay alone. Other columns are not read.
    """
    table = materialize(signature_table(docs, id_column, text_column), "signatures")
    usable = table.where("n_shingles > 0 AND id IS NOT NULL")
    classes = materialize(usable.groupBy("set_key").agg(F.min("id").alias("head"), F.count("*").alias("copies")), "equal_sets")
    equal = usable.select("id", "set_key").join(classes.where("copies > 1"), "set_key").select(F.col("id").alias("a"), F.col("head").alias("b")).where("a != b")
    heads = usable.join(classes.select(F.col("head").alias("id"), "set_key"), ["id", "set_key"]).select("id", "signature", "buckets")

    members = materialize(_crowded(heads.select("id", F.explode("buckets").alias("bucket"))), "buckets")
    central = _central(members)
    first = members.join(central, "bucket").where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    likely = materialize(_likely(first, heads), "likely_pairs")
    closest = likely.groupBy("a").agg(F.max_by("b", F.struct("equal", -F.col("b"))).alias("b"))
    paired = closest.select(F.explode(F.array("a", "b")).alias("id"))
    links = materialize(_confirmed(closest, _sets(docs, paired, id_column, text_column)), "links")

    apart = materialize(_apart(members, connected_components(links)), "members_apart")
    late = materialize(_links_between(apart, _sets(docs, apart.select("id"), id_column, text_column)), "links")

    groups = connected_components(links.union(late).union(equal))
    joined = table.select("id", "n_shingles").join(groups, table.id == groups.node, "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _crowded(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one, with the bucket's size."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def _central(members: DataFrame) -> DataFrame:
    """Each bucket's member that meets the most others over all its buckets."""
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    return members.join(met, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("center"))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt to cells that compare them.

    Rows of a cell with ``asks`` are to be compared with those with ``answers``. Members of the
    bucket's largest component never ask, so it isn't compared within itself. A crowded bucket
    has several cells, which together still cover every pair. Buckets with equal members count
    once.
    """
    known = members.join(groups, members.id == groups.node, "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    known = materialize(known, "bucket_components")
    parts = known.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id") % (1 << 40)).alias("digest"), F.bit_xor(F.xxhash64("id")).alias("digests"))
    mixed = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("strays"),
        F.sum("digest").alias("digest"),
        F.bit_xor("digests").alias("digests"),
    )
    once = mixed.where("strays > 0").groupBy("size", "digest", "digests").agg(F.min_by(F.struct("bucket", "largest", "strays"), "bucket").alias("one"))
    once = materialize(once.select("one.*", "size"), "mixed_buckets")

    blocks = lambda n: F.ceil(F.col(n) / CELL).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    stray = F.col("component") != F.col("largest")
    upto = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    asks = F.when(stray, F.transform(upto("size"), lambda j: F.struct(own("strays").alias("i"), j.alias("j")))).otherwise(F.array())
    answers = F.transform(upto("strays"), lambda i: F.struct(i.alias("i"), own("size").alias("j")))
    cells = known.join(once, "bucket").withColumn("cell", F.explode(F.array_distinct(F.concat(asks, answers))))
    return cells.select(
        "bucket", "cell.i", "cell.j", "id", "component", (stray & (F.col("cell.i") == own("strays"))).alias("asks"), (F.col("cell.j") == own("size")).alias("answers")
    )


def _links_between(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """For any two components that a cell shows to be linked, one link with ``a`` and ``b``."""

    def compare(table):
        import numpy as np
        import pyarrow as pa

        component, ids = table["component"].to_numpy(), table["id"].to_numpy()
        asks, answers = (np.flatnonzero(table[name].to_numpy(zero_copy_only=False)) for name in ("asks", "answers"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        parts = np.split(places, np.cumsum(sizes)[:-1])
        others = np.concatenate([parts[i] for i in answers]) if len(answers) else places[:0]
        starts = np.concatenate([[0], np.cumsum(sizes[answers])[:-1]]).astype(np.int64)
        held = np.zeros(len(places), np.int32)
        links = {}
        for i in asks if len(answers) else ():
            held[parts[i]] = 1
            shared = np.add.reduceat(held[others], starts)
            held[parts[i]] = 0
            near = SIMILAR[1] * shared >= SIMILAR[0] * (sizes[i] + sizes[answers] - shared)
            for k in answers[near & (component[answers] != component[i])]:
                links.setdefault((component[i], component[k]), (ids[i], ids[k]))
        a, b = np.array(list(links.values()), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return apart.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def _likely(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """The pairs whose signatures agree in enough slots, with their number as ``equal``."""
    side = lambda name: heads.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, SLOTS) for i in (2, 3))
            equal = (a == b).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(equal, pa.int32())], names=["a", "b", "equal"])

    return both.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long, equal int").where(F.col("equal") >= LIKELY)


def _sets(docs: DataFrame, ids: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The full shingle sets of the documents with these ids, made anew from their texts."""
    wanted = materialize(ids.distinct(), "wanted_ids")

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for part in _slices(batch, 2000):
                sets = [s.tobytes() for s in shingle_sets(x.as_py() for x in part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return materialize(rows.join(wanted, "id", "left_semi").mapInArrow(run, "id long, shingles binary"), "shingle_sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                linked.append(SIMILAR[1] * shared >= SIMILAR[0] * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, "a long, b long")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns.

    Rows are told apart by a number of their own, so ids may repeat or be NULL: of a row that is
    there twice one stays, and different texts under one id are judged each for itself. A row
    without an id only stays if no other of its group has one."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered = materialize(numbered, "numbered_documents")

    def dropped() -> DataFrame:
        groups = near_duplicate_groups(numbered.select("row", "doc.text"), "row").select("row", "component_id")
        members = materialize(groups.join(numbered.select("row", "doc.doc_id"), "row"), "group_members")
        smallest = F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row"))
        kept = members.groupBy("component_id").agg(smallest.alias("smallest")).select("smallest.row")
        return members.join(kept, "row", "left_anti").select("row")

    return numbered.join(materialize_alone(dropped, "near_duplicates"), "row", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
