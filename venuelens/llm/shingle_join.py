"""Groups of near-identical documents by an exact n-gram Jaccard join.

The document by shingle incidence matrix is multiplied with its own transpose,
block by block, and only where a product can still reach the similarity bound:

* A document enters the product with its first ``n - ceil(t n) + 1`` shingles
  in one global order (``t`` is the least similarity).  Two documents that are
  similar enough share at least one of these columns.
* The order puts frequent shingles last, so that a passage that many documents
  repeat seldom makes a column.  Frequencies are counted over the whole corpus.
* Columns that hold the very same documents are one column with a weight: long
  texts with near copies share hundreds of them.
* Overlap counts accumulate per pair over the columns, and a pair whose count
  falls below the bound that follows from both sizes is dropped.
* The overlap of the pairs left is counted on the whole sets.

Documents with equal shingle sets are one row of the matrix.  Thousands of near
copies of one text would still give millions of pairs, all in one component.
So documents are first compared with one leading document of their columns and
linked groups are merged; then only pairs that still lie in different groups
are multiplied out.  No link between groups is lost: two documents of one group
are linked already, directly or through others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.bytetext import distinct, shingle_hashes, text_slices, word_hashes
from venuelens.llm.joins import columns_of, document_key, small_side, whole_row, without_keys
from venuelens.operators.graph import connected_components
from venuelens.session import checkpoint_root

# Shingles are counted in so many slots, over all documents.  Any order gives the same
# links; counts only keep columns short, so shingles may share a slot.
COUNT_BLOCKS, BLOCK_SLOTS = 256, 1 << 15
COUNTED_AT_ONCE = 500_000
MARK_SLOTS = 1 << 20
CROWDED = 40        # columns of more documents are multiplied in blocks
PART_ROWS = 1024


def _document_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its distinct shingles, ascending."""
    for start, end, data, offsets in text_slices(column):
        hashes, places = shingle_hashes(*word_hashes(data, offsets))
        for i in range(end - start):
            yield start + i, distinct(hashes[places[i]:places[i + 1]])


_FACTS = "id long, n_shingles long, digest binary, block int, slots binary"


def _digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _slots(members: np.ndarray) -> np.ndarray:
    return (members % np.uint64(COUNT_BLOCKS * BLOCK_SLOTS)).astype(np.int32)


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two kinds of rows: every text with the size and digest of its shingle set, and
    the slots that shingles fall into, by block and two bytes each.
    """
    held, size = [], 0
    names = ["id", "n_shingles", "digest", "block", "slots"]

    def counted() -> pa.RecordBatch:
        slots = np.sort(_slots(np.concatenate(held)))
        bounds = np.searchsorted(slots, np.arange(COUNT_BLOCKS + 1) * BLOCK_SLOTS)
        inside = (slots % BLOCK_SLOTS).astype(np.uint16)
        some = [i for i in range(COUNT_BLOCKS) if bounds[i] < bounds[i + 1]]
        none = pa.nulls(len(some), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, none, pa.nulls(len(some), pa.binary()), pa.array(some, pa.int32()),
             pa.array([inside[bounds[i]:bounds[i + 1]].tobytes() for i in some], pa.binary())], names=names)

    for batch in batches:
        sizes, digests = [], []
        for _, members in _document_sets(batch.column("text")):
            sizes.append(len(members))
            digests.append(_digest(members))
            held.append(members)
            size += len(members)
            if size >= COUNTED_AT_ONCE:
                yield counted()
                held, size = [], 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], names=names)
    if size:
        yield counted()


def _block_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How full the slots of each block are, on a logarithmic scale of one byte."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, slots in zip(batch.column("block").to_pylist(), batch.column("slots").to_pylist()):
            number = np.bincount(np.frombuffer(slots, np.uint16), minlength=BLOCK_SLOTS)
            counts[block] = counts[block] + number if block in counts else number
    levels = [np.floor(4 * np.log2(np.maximum(number, 1))).astype(np.uint8).tobytes() for number in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(levels, pa.binary())],
                                     names=["block", "levels"])


def _shingle_levels(facts: DataFrame) -> np.ndarray:
    """How frequent the shingles of each slot are in the whole corpus, one byte per slot."""
    found = (facts.where(F.col("block").isNotNull()).select("block", "slots").repartition("block")
             .mapInArrow(_block_levels, "block int, levels binary").toArrow())
    levels = np.zeros((COUNT_BLOCKS, BLOCK_SLOTS), dtype=np.uint8)
    for block, own in zip(found.column("block").to_pylist(), found.column("levels")):
        levels[block] = np.frombuffer(own.as_buffer(), np.uint8)
    return levels.ravel()


def leading(size, percent: int):
    """How many leading shingles of a set enter the product: n - ceil(t n) + 1."""
    return size - (size * percent + 99) // 100 + 1


def _leading_columns(levels, percent: int):
    """Per text: the size and digest of its shingle set, and its leading shingles."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = levels.value
        for batch in batches:
            sizes, digests, columns = [], [], []
            for _, members in _document_sets(batch.column("text")):
                sizes.append(len(members))
                digests.append(_digest(members))
                members = members[np.argsort(frequency[_slots(members)], kind="stable")]
                kept = leading(len(members), percent) if len(members) else 0
                columns.append(members[:kept].view(np.int64))
            lengths = np.cumsum([0, *map(len, columns)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()),
                                          pa.array(np.concatenate([*columns, np.zeros(0, np.int64)])))],
                names=["id", "n", "digest", "columns"])
    return rows


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each text."""
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column("text")):
            hashes, places = shingle_hashes(*word_hashes(data, offsets))
            members = [distinct(hashes[places[i]:places[i + 1]]).view(np.int64)
                       for i in range(end - start)]
            lengths = np.concatenate([[0], np.cumsum([len(m) for m in members])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, end - start),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()),
                                          pa.array(np.concatenate(members)))],
                names=["id", "members"])


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough, as (src, dst).

    Only texts whose id falls into a marked slot are hashed again.  There are
    MARK_SLOTS slots, so the broadcast marks have a fixed bound; the joins after
    them drop what shares a slot by chance.
    """
    pairs = pairs.select("a", "b").checkpoint()
    slot = F.pmod(F.xxhash64("id"), F.lit(MARK_SLOTS)).alias("slot")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot).distinct()
    sets = (texts.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi")
            .select("id", "text").mapInArrow(_sets, "id long, members array<long>"))
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("members").alias("_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("members").alias("_a")), "a"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (both.where((100 + percent) * shared >= percent * (F.size("_a") + F.size("_b")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _similar_sizes(n_a: str, n_b: str, percent: int):
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def _reaches(shared, n_a, n_b, percent: int):
    """Whether ``shared`` common leading columns leave a pair a chance.

    Outside its leading columns the larger set has ceil(t n) - 1 shingles, and
    the overlap must come to t / (1 + t) of both sizes together.
    """
    outside = F.floor((F.greatest(n_a, n_b) * percent + 99) / 100) - 1
    return (100 + percent) * (shared + outside) >= percent * (n_a + n_b)


def _grouped(live: DataFrame, links: DataFrame) -> DataFrame:
    """The columns with the group of each document: the leader that its links lead up to.

    A document is linked to one leader at most, which may have a leader itself.  Two
    steps that double the way follow up to four links; documents further down stay in
    groups of their own, which costs time but loses nothing.
    """
    above = links.select(F.col("dst").alias("id"), F.col("src").alias("leader"))
    for _ in range(2):
        further = above.select(F.col("id").alias("leader"), F.col("leader").alias("_next"))
        above = above.join(further, "leader", "left").select("id", F.coalesce("_next", "leader").alias("leader")).checkpoint()
    return live.drop("group").join(above, "id", "left").select(
        *[c for c in live.columns if c != "group"], F.coalesce("leader", "id").alias("group")).checkpoint()


def _leader_pairs(live: DataFrame, percent: int) -> DataFrame:
    """For each group, the leading document of a column that it shares most columns with.

    The leader of a column is its most central document, the one whose columns
    are the most common: among copies with small changes, the least changed.
    """
    central = F.struct("centrality", "id", "n", "group")
    members = live.groupBy("column", "group").agg(F.max(central).alias("_m"), F.first("weight").alias("weight"))
    leaders = live.groupBy("column").agg(F.max(central).alias("_l"))
    pairs = (members.join(leaders, "column").where(F.col("_l.group") != F.col("group"))
             .groupBy("group", F.col("_l.id").alias("a"), F.col("_m.id").alias("b"))
             .agg(F.sum("weight").alias("shared"), F.first("_l.n").alias("n_a"),
                  F.first("_m.n").alias("n_b"))
             .where(_similar_sizes("n_a", "n_b", percent)
                    & _reaches(2 * F.col("shared"), F.col("n_a"), F.col("n_b"), percent)))
    return pairs.groupBy("group").agg(
        F.max_by(F.struct("a", "b"), F.struct("shared", "a", "b")).alias("_p")).select("_p.*")


def _pairs_in_block(percent: int):
    """Pairs of one block of a crowded column, by a dense product of its documents' columns.

    A pair is given out only in the first column that both have.
    """
    def pairs(block: pa.Table) -> pa.Table:
        first = {name: block.column(name).to_numpy() for name in ("id", "n", "group", "part", "part_1", "part_2")}
        column = block.column("column")[0].as_py()
        lists = block.column("columns").combine_chunks()
        names, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        weights = np.zeros(len(names), dtype=np.float32)
        weights[place] = block.column("weights").combine_chunks().flatten().to_numpy()
        matrix = np.zeros((len(block), len(names)), dtype=np.float32)
        matrix[np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy()), place] = 1
        group, n = first["group"], first["n"]
        if first["part_1"][0] == first["part_2"][0]:
            values, counts = np.unique(group, return_counts=True)
            left, right = np.flatnonzero(group != values[counts.argmax()]), np.arange(len(block))
        else:
            left, right = (np.flatnonzero(first["part"] == first[name][0]) for name in ("part_1", "part_2"))
        earlier, found = names < column, []
        for at in range(0, len(left), 256):
            rows = left[at:at + 256]
            shared = (matrix[rows] * weights) @ matrix[right].T
            larger = np.maximum(n[rows][:, None], n[right][None])
            both = n[rows][:, None] + n[right][None]
            possible = (100 + percent) * (shared + (larger * percent + 99) // 100 - 1) >= percent * both
            possible &= (group[rows][:, None] != group[right][None]) & (100 * (both - larger) >= percent * larger)
            i, j = np.nonzero(possible)
            new = (matrix[rows[i]][:, earlier] * matrix[right[j]][:, earlier]).sum(1) == 0
            found.append(np.stack([first["id"][rows[i[new]]], first["id"][right[j[new]]]]))
        found = np.sort(np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1), axis=0)
        return pa.table({"a": found[0], "b": found[1]})
    return pairs


def _crowded_pairs(crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs whose overlap in crowded columns alone allows a link.

    Such a column is cut into parts of about PART_ROWS documents, and each pair
    of parts is one block, so no task holds a whole column.
    """
    parts = F.ceil(F.col("width") / PART_ROWS)
    lists = crowded.groupBy("id").agg(F.first("n").alias("n"), F.first("group").alias("group"),
                                      F.collect_list(F.struct("column", "width", "weight")).alias("_each"))
    rows = (lists.select("id", "n", "group", F.col("_each.column").alias("columns"),
                         F.col("_each.weight").alias("weights"), F.explode("_each").alias("_e"))
            .select("id", "n", "group", "columns", "weights", "_e.column", "_e.width")
            .withColumn("part", F.pmod(F.xxhash64("id"), parts))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("part_1", F.least("part", "_other")).withColumn("part_2", F.greatest("part", "_other")))
    return (rows.drop("_other", "width").groupBy("column", "part_1", "part_2")
            .applyInArrow(_pairs_in_block(percent), "a long, b long"))


def _pairs_between_groups(live: DataFrame, percent: int) -> DataFrame:
    """All pairs from different groups whose accumulated overlap still allows a link.

    In crowded columns overlaps are counted block by block.  In all others they are
    joined and summed; there, a pair may also share as many crowded columns as
    either document has.
    """
    mixed = live.groupBy("column").agg(F.min("group").alias("_1"), F.max("group").alias("_2"))
    rows = live.join(mixed.where("_1 != _2").select("column"), "column", "left_semi")
    few = rows.where(F.col("width") <= CROWDED)
    a = few.select("column", "weight", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "group", "crowded")])
    b = few.select("column", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "group", "crowded")])
    sparse = (a.join(b, "column")
              .where((F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b"))
                     & _similar_sizes("n_a", "n_b", percent))
              .groupBy("id_a", "id_b").agg(
                  (F.sum("weight") + F.first(F.least("crowded_a", "crowded_b"))).alias("shared"),
                  F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
              .where(_reaches(F.col("shared"), F.col("n_a"), F.col("n_b"), percent))
              .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    return sparse.union(_crowded_pairs(rows.where(F.col("width") > CROWDED), percent)).distinct()


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of distinct five-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links lead to, the document's own included.  Words are runs
    of anything but white space, with A-Z lower-cased; a text of one to four
    words has its whole sequence as one shingle.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id and text give one row each, with equal results.  Ids
    must be integers; rows with a null id are left out.  Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
                             ).where(F.col("id").isNotNull())
    facts = texts.mapInArrow(_facts, _FACTS).checkpoint()
    known = facts.where(F.col("block").isNull()).select("id", "n_shingles", "digest")
    levels = spark.sparkContext.broadcast(_shingle_levels(facts))
    classes = (texts.mapInArrow(_leading_columns(levels, percent),
                                "id long, n long, digest binary, columns array<long>")
               .where("n > 0").groupBy("digest").agg(
                   F.min("id").alias("id"), F.first("n").alias("n"),
                   F.min_by("columns", "id").alias("columns")).checkpoint())
    entries = classes.select("id", F.explode("columns").alias("column"))
    # Columns with the same documents get the same name, made of the ids' hashes.
    common = entries.groupBy("column").agg(
        F.count(F.lit(1)).alias("width"), F.bit_xor(F.xxhash64("id")).alias("_1"),
        F.bit_xor(F.xxhash64(F.lit("other"), "id")).alias("_2")).where("width > 1").select(
        "column", "width", F.xxhash64("width", "_1", "_2").alias("_name"))
    live = (entries.join(common, "column").groupBy("id", F.col("_name").alias("column"), "width")
            .agg(F.count(F.lit(1)).alias("weight")).checkpoint())
    about = live.groupBy("id").agg(
        F.sum(F.col("width") * F.col("weight")).alias("centrality"),
        F.sum(F.when(F.col("width") > CROWDED, F.col("weight")).otherwise(0)).alias("crowded"))
    live = (live.join(about.join(classes.select("id", "n"), "id"), "id")
            .select("column", "width", "weight", "id", "n", "centrality", "crowded", F.col("id").alias("group")))

    links = _verified(_leader_pairs(live, percent), texts, percent).checkpoint()
    live = _grouped(live, links)
    links = links.union(_verified(_pairs_between_groups(live, percent), texts, percent)).checkpoint()

    components = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")),
                                      links)
    named = (classes.select("digest", "id").join(components, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return known.join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "id").alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each linked group the smallest ``doc_id`` stays.

    A null ``doc_id`` comes after all others.  Of rows that repeat a ``doc_id``
    and text, any one stays.
    """
    keyed = documents.select(document_key().alias("_key"), "doc_id", "text")
    found = similar_documents(keyed, id_col="_key", percent=percent).where("component_id != _key")
    linked = small_side(found.select(F.explode(F.array("_key", "component_id")).alias("_key"), "component_id").distinct())
    named = keyed.select("_key", "doc_id").join(linked, "_key").checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("_1"), "doc_id", "_key")
    stays = named.groupBy("component_id").agg(F.min_by("_key", first).alias("_stays"))
    kept = without_keys(documents, named.join(stays, "component_id").where("_key != _stays").select("_key"))

    repeated = small_side(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    if repeated.isEmpty():
        return kept
    kept = kept.select(whole_row(documents), document_key().alias("_key"))
    return (kept.join(repeated, "_key", "left_anti")
            .unionByName(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
            .select(*columns_of(documents.columns)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the delivered corpus."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
