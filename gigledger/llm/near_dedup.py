"""Near-duplicate documents by a multi-index Hamming join of minwise signatures.

1. Each document becomes a set of word shingles and a signature of 32 minima of 16
   bits.  Documents with equal sets form a class at once, whatever its size.
2. Signatures are cut into 8 chunks of 4 minima.  Two signatures that differ in at
   most 15 places differ in at most one place of some chunk, so each chunk is
   indexed 4 times, each time with another of its minima left out.  Every pair
   within that distance shares a key.  Sets at similarity 0.8 differ in 6.4 places on
   average and in more than 15 with a probability of about 1 in 10,000; nearer ones
   far more rarely, and keys are shared by most pairs beyond the distance too.
3. Classes that share keys directly or through others form a cluster.  Each class is
   first compared, on its full shingle set, with one leader of its keys.  That joins
   most of a large family of copies by one comparison for each.
4. What a cluster still has in several groups is compared between the groups: all but
   the largest group ask every member, in blocks that fit a task.
5. Confirmed links are contracted to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.llm.components import connected_components
from gigledger.llm.store import in_small_batches, materialize
from gigledger.llm.words import BlockWords, block_words, mix, text_blocks

CHUNKS, CHUNK = 8, 4
SIGNATURE = CHUNKS * CHUNK
MAX_DISTANCE = 2 * CHUNKS - 1
#: Shingles whose sets one verification task holds.
TASK_SHINGLES = 500_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def shingle_rows(words: BlockWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block and the number of them before each row, repeats included.

    A row with fewer than ``width`` words has one shingle of all its words.
    """
    counts = np.diff(words.rows)
    n = len(words.hashes)
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams[:n - k] += mix(words.hashes[k:], k + 1)
    per_row = np.maximum(counts - width + 1, np.minimum(counts, 1))
    place = np.arange(n) - np.repeat(words.rows[:-1], counts)
    keep = place < np.repeat(per_row, counts)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.rows[row]:words.rows[row + 1]]
        grams[words.rows[row]] = sum((int(mix(own[k:k + 1], k + 1)[0]) for k in range(len(own))), 0) % 2**64
    return mix(grams[keep]), np.concatenate([[0], np.cumsum(per_row)])


def _signatures(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One row of 32 minima of 16 bits for each text; texts without words get zeros."""
    out = np.zeros((len(rows) - 1, SIGNATURE), np.uint16)
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        factors = np.random.default_rng(7).integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat(grams * factor, rows[full])
            out[full, k] = mix(least).astype(np.uint16)
    return out


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, number of distinct shingles, a 128-bit hash of the set, and the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                grams, rows = shingle_rows(block_words(block), width)
                signatures = _signatures(grams, rows)
                sizes = np.zeros(len(rows) - 1, np.int64)
                sums = np.zeros((len(rows) - 1, 2), np.uint64)
                for k in np.flatnonzero(np.diff(rows)):
                    own = np.unique(grams[rows[k]:rows[k + 1]])
                    sizes[k] = len(own)
                    sums[k] = own.sum(dtype=np.uint64), mix(own, 99).sum(dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.last - block.first),
                    pa.array(sizes), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                    pa.array([x.tobytes() for x in signatures], pa.binary()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH_SCHEMA)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with each one of its minima left out."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = np.empty((len(signatures), CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        kept = [k for k in range(CHUNK) if k != left_out]
        packed = sum(chunks[:, :, k] << np.uint64(16 * i) for i, k in enumerate(kept))
        for chunk in range(CHUNKS):
            keys[:, chunk, left_out] = mix(packed[:, chunk], 1 + chunk * CHUNK + left_out)
    return keys.reshape(len(signatures), SIGNATURE)


def _as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SIGNATURE)


def _index(classes: DataFrame) -> DataFrame:
    """(key, node) for each of the 32 keys of a class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = chunk_keys(_as_matrix(batch.column(1)))
            nodes = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), SIGNATURE)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(nodes)], ["key", "node"])

    return classes.select("node", "signature").mapInArrow(run, "key long, node long")


def _common(own: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(own, other, assume_unique=True))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (node, leader) whose full shingle sets are similar."""

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = _common(x, y)
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    leading = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("leading"))
    return pairs.join(sets.select("node", "shingles"), "node").join(leading, "leader").filter(
        F.arrow_udf(similar, "boolean")("shingles", "leading")).select("node", "leader")


def linked_pairs(nodes: np.ndarray, groups: np.ndarray, n_asking: int, signatures: np.ndarray, sets: list[np.ndarray],
                 percent: int) -> list[tuple[int, int]]:
    """Links between the first ``n_asking`` documents and all others, as far as they join groups.

    Documents of one group are joined already, by earlier steps or by links found
    here, and are not compared.
    """
    n = len(nodes)
    sizes = np.array([len(x) for x in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(local.max() + 1, np.int64)
    group = groups.copy()
    found = []
    for a in range(min(n_asking, n - 1)):
        rest = np.arange(a + 1, n)
        small, large = np.minimum(sizes[a], sizes[rest]), np.maximum(sizes[a], sizes[rest])
        rest = rest[(group[rest] != group[a]) & (100 * small >= percent * large)]
        rest = rest[(signatures[rest] != signatures[a]).sum(axis=1) <= MAX_DISTANCE]
        if not len(rest):
            continue
        own = local[bounds[a]:bounds[a + 1]]
        marked[own] = 1
        if len(rest) > 8:
            tail = rest[0]
            common = np.add.reduceat(marked[local[bounds[tail]:]], bounds[tail:-1] - bounds[tail])[rest - tail]
        else:
            common = np.array([marked[local[bounds[b]:bounds[b + 1]]].sum() for b in rest])
        marked[own] = 0
        for b in rest[100 * common >= percent * (sizes[a] + sizes[rest] - common)]:
            if group[b] != group[a]:
                group[group == group[b]] = group[a]
                found.append((int(nodes[a]), int(nodes[b])))
    return found


def _shingle_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``members`` (node, set_a, ...) with their sorted shingle hashes as ``shingles``."""
    columns = members.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column("set_a").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                grams, rows = shingle_rows(block_words(block), width)
                own = [np.unique(grams[rows[k]:rows[k + 1]]) for k in range(len(rows) - 1)]
                # Rows may share a doc_id; the text of the class is the one with its hash.
                right = [x.sum(dtype=np.uint64).view(np.int64) == expected[block.first + k] for k, x in enumerate(own)]
                part = batch.select(columns).slice(block.first, block.last - block.first)
                part = part.append_column("shingles", pa.array([x.tobytes() for x in own], pa.binary()))
                yield part.filter(pa.array(right, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").filter("node is not null")
    schema = members.withColumn("shingles", F.lit(b"")).schema
    return materialize(members.join(texts, "node").mapInArrow(run, schema).dropDuplicates(["node", "set_a"]), "shingle-sets")


def _links_between_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between different groups of a cluster.

    ``members`` has node, component (the cluster), joined (the group), n_shingles,
    signature and shingles.  The largest group of each cluster asks nothing; all
    others ask every member.  Both sides are cut into blocks that fit a task.
    """
    groups = members.groupBy("component", "joined").agg(F.sum("n_shingles").alias("total"))
    clusters = groups.groupBy("component").agg(
        F.sum("total").alias("total"), F.max(F.struct("total", "joined")).alias("largest"), F.count("*").alias("n_groups")
    ).filter("n_groups > 1")
    blocks = lambda size: F.ceil(size / TASK_SHINGLES).cast("int")
    clusters = clusters.select(
        "component", "total", F.col("largest.joined").alias("largest"), blocks(F.col("total")).alias("parts"),
        blocks(F.col("total") - F.col("largest.total")).alias("asking_parts"))
    tasks = clusters.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0] // TASK_SHINGLES + 1

    placed = members.join(clusters, "component")
    block = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    place = lambda asking, asked, asks: F.struct(asking.alias("asking"), asked.alias("asked"), F.lit(asks).alias("asks"))
    asks = F.when(F.col("joined") != F.col("largest"), F.transform(every("parts"), lambda k: place(block("asking_parts"), k, True)))
    # Where a member asks its own block, it need not answer there too.
    answering = F.filter(every("asking_parts"), lambda k: (F.col("joined") == F.col("largest")) | (k != block("asking_parts")))
    answers = F.transform(answering, lambda k: place(k, block("parts"), False))
    placed = placed.withColumn("place", F.explode(F.concat(answers, F.coalesce(asks, F.array()))))
    whole = (F.col("parts") == 1) & (F.col("asking_parts") == 1)
    dealt = placed.select(
        "node", "component", "joined", "signature", "shingles", "place.asking", "place.asked", "place.asks",
        F.when(whole, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "place.asking", "place.asked")).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("asking", "ascending"), ("asked", "ascending"), ("asks", "descending")])
        column = lambda name: table.column(name).to_numpy()
        keys = np.stack([column("component"), column("asking"), column("asked")])
        nodes, joined, asks = column("node"), column("joined"), column("asks")
        signatures = _as_matrix(table.column("signature"))
        shingles = table.column("shingles")
        cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
        found = []
        for first, last in zip([0, *cuts], [*cuts, len(nodes)], strict=True):
            own = slice(first, last)
            if asks[first] and last - first > 1:
                sets = [np.frombuffer(shingles[int(k)].as_buffer(), np.uint64) for k in range(first, last)]
                found += linked_pairs(nodes[own], joined[own], int(asks[own].sum()), signatures[own], sets, percent)
        return pa.table({"u": pa.array([x[0] for x in found], pa.int64()), "v": pa.array([x[1] for x in found], pa.int64())})

    return dealt.groupBy("task").applyInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of each document of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` % in common (intersection over union).  A text of fewer words has one
    shingle.  Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (true for that document).

    A null, empty or blank text is linked with nothing and kept.  Rows without a
    doc_id keep a null component_id unless a row with an id has the same or a
    similar set; they are kept only in the first case.  Rows that repeat a doc_id are
    judged each by its own text.  Other columns are ignored.
    """
    rows = materialize(sketch(docs, width), "sketches")
    classes = materialize(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")
    index = _index(classes)
    leaders = index.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last")
    led = materialize(index.join(leaders, "key").groupBy("node", "leader").agg(F.count("*").alias("n_keys")), "shared-keys")
    clusters = connected_components(led.select(F.col("node").alias("u"), F.col("leader").alias("v")))
    sets = _shingle_sets(docs, classes.select("node", "set_a", "n_shingles", "signature").join(clusters, "node"), width)

    # The leader that shares the most keys with a document is the likeliest to be similar.
    nearest = led.filter("node != leader").groupBy("node").agg(F.max(F.struct("n_keys", "leader"))["leader"].alias("leader"))
    joined = connected_components(_confirmed(nearest, sets, percent).select(F.col("node").alias("u"), F.col("leader").alias("v")))
    grouped = sets.join(joined.withColumnRenamed("component", "joined"), "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    links = _links_between_groups(grouped, percent)
    components = connected_components(links.unionByName(joined.select(F.col("node").alias("u"), F.col("component").alias("v"))))
    named = classes.join(components, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    alone = F.col("n_shingles") == 0
    return rows.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
