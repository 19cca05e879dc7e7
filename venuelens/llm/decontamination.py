"""Find benchmark passages in training documents by winnowing.

Both sides are cut into overlapping grams of GRAM words.  Of every WINDOW grams
in a row only the smallest hash is kept as a fingerprint, so a shared span of
GRAM + WINDOW - 1 words always leaves a common fingerprint.  Documents that
share a fingerprint with a benchmark item are candidates; only there are hits
extended, by comparing every span of that many words.

Items shorter than such a span are one short window each; their few distinct
lengths are compared directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.joins import document_key, without_keys
from venuelens.session import checkpoint_root

GRAM = 8
WINDOW = 3
SPAN = GRAM + WINDOW - 1  # ten words
MARK_SLOTS = 1 << 20

# Words are runs of ASCII letters and digits and of any other non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    plain = F.octet_length(text) == F.length(text)  # ASCII only: lower() changes A-Z alone
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(folded, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _joined(df: DataFrame, source: str, shift: int, how, name: str) -> DataFrame:
    """Adds ``name``: ``how`` of each element and the one ``shift`` places on, where both exist.

    Each step is a column of its own, so that it is computed once.
    """
    kept = F.greatest(F.size(source) - shift, F.lit(0))
    return df.withColumn(name, F.zip_with(
        F.slice(source, F.lit(1), kept), F.slice(source, F.lit(shift + 1), kept), how))


def _grams(df: DataFrame, size: int) -> DataFrame:
    """Adds ``_g<size>``: hashes of all runs of ``size`` words, built by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        if f"_g{done + step}" not in df.columns:
            df = _joined(df, f"_g{done}", step, lambda a, b: F.xxhash64(a, b), f"_g{done + step}")
        done += step
    return df


def _hashed(texts: DataFrame, id_col: str) -> DataFrame:
    return (texts.select(id_col, words_of(F.col("text")).alias("_words"))
            .select(id_col, F.size("_words").cast("long").alias("n_words"),
                    F.transform("_words", lambda w: F.xxhash64(w)).alias("_g1")))


def _with_fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """Adds ``_prints``: winnowed hashes, and all grams of the short lengths."""
    df = _grams(df, GRAM)
    smallest = f"_g{GRAM}"
    for width in range(2, WINDOW + 1):
        df = _joined(df, smallest, 1, lambda a, b: F.least(a, b), f"_m{width}")
        smallest = f"_m{width}"
    for size in short:
        df = _grams(df, size)
    return df.withColumn("_prints", F.array_distinct(F.concat(smallest, *[f"_g{n}" for n in short])))


def _windows(df: DataFrame, id_col: str, sizes: list[int]) -> DataFrame:
    """(id, size, place, hash) of all runs of the given numbers of words."""
    for size in sizes:
        df = _grams(df, size)
    runs = F.explode(F.array(*[F.struct(F.lit(n).alias("size"), F.col(f"_g{n}").alias("hashes"))
                               for n in sizes]))
    return (df.select(id_col, "n_words", runs.alias("_r"))
            .select(id_col, "n_words", F.col("_r.size").alias("size"),
                    F.posexplode("_r.hashes").alias("place", "hash")))


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document lie in a passage of the benchmark.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  A passage is any ten words in a row of
    an item, or the whole of a shorter item that has words.  Returns one row per
    doc_id: ``n_words``, ``n_hit`` (words inside any passage), ``items`` (ids,
    sorted as text) and ``contaminated``.

    Null texts have no words.  Items without an id or without words are left out.
    Rows that repeat a doc_id are read as one document.
    """
    checkpoint_root(documents.sparkSession)
    items = _hashed(benchmark.where(F.col("item_id").isNotNull()), "item_id").where("n_words > 0").checkpoint()
    short = sorted(r[0] for r in items.where(F.col("n_words") < SPAN).select("n_words").distinct().collect())
    sizes = [*short, SPAN]
    passages = (_windows(items, "item_id", sizes)
                .where(F.col("size") == F.least("n_words", F.lit(SPAN)))
                .select("size", "hash", F.col("item_id").cast("string").alias("item_id")).distinct())
    # Prints of a length are only wanted from items of that length.
    long_prints = _with_fingerprints(items.where(F.col("n_words") >= SPAN), []).select(F.explode("_prints").alias("print"))
    prints = (long_prints.union(passages.where(F.col("size") < SPAN).select("hash"))
              .distinct().withColumn("_hit", F.lit(1)))

    documents = documents.select("doc_id", "text")
    seen = (_with_fingerprints(_hashed(documents, "doc_id"), short)
            .select("doc_id", "n_words", F.explode_outer("_prints").alias("print"))
            .join(prints, "print", "left")
            .groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("_hit").alias("_hit"))
            .checkpoint())

    # Candidates are read again by the slot that their id falls into: a bounded
    # number of marks.  Others in a slot have no passage, so they add nothing.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_SLOTS)).alias("_slot")
    marks = seen.where("_hit = 1").select(slot).distinct()
    candidates = documents.withColumn("_slot", slot).join(F.broadcast(marks), "_slot", "left_semi")
    found = (_windows(_hashed(candidates, "doc_id"), "doc_id", sizes)
             .join(passages, ["size", "hash"])
             .select("doc_id", "place", "size", "item_id").checkpoint())
    inside = F.explode(F.sequence("place", F.col("place") + F.col("size") - 1))
    hit = (found.select("doc_id", "place", "size").distinct().select("doc_id", inside.alias("_word"))
           .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    named = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (seen.select("doc_id", "n_words").join(hit.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    found = find_benchmark_text(documents.select(document_key().alias("doc_id"), "text"), benchmark)
    return without_keys(documents, found.where("contaminated").select("doc_id"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every delivered document, with a digest of the items found."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
