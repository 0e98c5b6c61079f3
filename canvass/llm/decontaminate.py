"""Find benchmark passages in documents by spaced-seed hashing.

A seed hashes some of the words around a position and ignores the others, by
fixed masks.  The two masks are chosen so that in any 13 words with up to two
substituted, at least one seed is untouched.  Shorter items are cut into one
part more than they may have substitutions, and each part is a seed.  Seeds of
the documents meet seeds of the benchmark, and around every hit the aligned
words are compared.  Only built-in functions are used, and only hits leave the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.tokens import BETWEEN_WORDS
from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import broadcast_if_small, scan_table

WINDOW = 13
SHORTEST_ITEM = 3
# How many words may be substituted, by the number of words that are compared.
SUBSTITUTIONS = {SHORTEST_ITEM: 0, 8: 1, 10: 2}
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: letters and digits in lower case."""
    words = F.split(F.lower(text), BETWEEN_WORDS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _allowed(size: int) -> int:
    return max((n for least, n in SUBSTITUTIONS.items() if least <= size), default=0)


def _part(size: int) -> int:
    """The number of words in each seed of an item shorter than the window."""
    return size // (_allowed(size) + 1)


def _seeds(words: Column, at: Column, masks: list[tuple[int, ...]]) -> Column:
    """The seeds that start at a position, one for each mask that fits."""
    return F.array(*[
        F.when(at + mask[-1] < F.size(words), F.xxhash64(F.lit(str(mask)), *[F.get(words, at + i) for i in mask])) for mask in masks])


def _seeded(df: DataFrame, key: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """``(key, at, seed)``: one row per seed of ``words`` and the position where it starts."""
    spots = df.select(key, "words", F.posexplode_outer("words").alias("at", "_word")).where("_word IS NOT NULL")
    return spots.select(key, "at", F.explode_outer(_seeds(F.col("words"), F.col("at"), masks)).alias("seed")).where("seed IS NOT NULL")


def _item_seeds(items: DataFrame) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """The seeds of all benchmark items, and the masks that they take."""
    size = F.size("words")
    sizes = {r[0] for r in items.select(F.least(size, F.lit(WINDOW))).distinct().collect()}
    seeds = _seeded(items.where(size >= WINDOW), "item_id", list(MASKS))
    masks = list(MASKS) if WINDOW in sizes else []
    for short in sorted(s for s in sizes if SHORTEST_ITEM <= s < WINDOW):
        mask = tuple(range(_part(short)))
        parts = _seeded(items.where(size == short), "item_id", [mask]).where(F.col("at") % len(mask) == 0)
        seeds = seeds.unionByName(parts)
        masks += [mask] if mask not in masks else []
    return seeds.select("seed", "item_id", F.col("at").alias("item_at")).distinct(), masks or list(MASKS)


def _matches(doc: Column, item: Column, shift: Column) -> Column:
    """Whether the words match in some window when ``item`` is laid over ``doc`` at ``shift``."""
    equal = F.transform(item, lambda w, i: F.when(
        (shift + i >= 0) & (F.get(doc, shift + i) == w), 1).otherwise(0))
    span = F.least(F.size(item), F.lit(WINDOW))
    allowed = F.lit(0)
    for least, n in SUBSTITUTIONS.items():
        allowed = F.when(span >= least, n).otherwise(allowed)
    starts = F.sequence(F.lit(1), F.size(item) - span + 1)
    return F.exists(starts, lambda s: F.aggregate(F.slice(equal, s, span), allowed, lambda total, one: total + one) >= span)


def _row_key() -> Column:
    """Tells rows apart that share an id or have none."""
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(row, doc_id, item_id)`` for each document row and each item that it holds."""
    spark = configure_session(docs.sparkSession)
    work_dir = new_work_dir(spark, "decontaminate")
    items = persist_table(
        benchmark.select("item_id", word_hashes(F.col("text").cast("string")).alias("words")), f"{work_dir}/items")
    seeds, masks = _item_seeds(items)
    seeds = persist_table(seeds, f"{work_dir}/seeds")
    rows = docs.select(_row_key().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    texts = rows.select("row", word_hashes(F.col("text")).alias("words"))
    hits = persist_table(
        _seeded(texts, "row", masks).join(broadcast_if_small(seeds), "seed")
        .select("row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), f"{work_dir}/hits")
    # Texts are read again, so that no scan carries whole texts along with every seed.
    laid = rows.join(broadcast_if_small(hits), "row").select(
        "row", "doc_id", "item_id", "shift", word_hashes(F.col("text")).alias("words")).join(
        items.withColumnRenamed("words", "item_words"), "item_id")
    return laid.where(_matches(F.col("words"), F.col("item_words"), F.col("shift"))).select("row", "doc_id", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  One row per distinct pair:
    ``doc_id, item_id``.  A passage is 13 words in a row with up to two
    substituted.  Shorter items must match whole: with up to two substitutions
    from 10 words on, one from 8, none below.  Items of one or two words, and
    null and blank texts, match nothing.  A document without an id is judged
    like any other.
    """
    return _found(docs, benchmark).select("doc_id", "item_id").distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns.

    Rows that share an id, or have none, are judged each by its own text.
    """
    spark = configure_session(docs.sparkSession)
    found = persist_table(_found(docs, benchmark).select("row").distinct(), f"{new_work_dir(spark, 'decontaminate')}/found")
    key = F.xxhash64(docs["doc_id"], docs["text"].cast("string"))
    return docs.join(broadcast_if_small(found), key == found["row"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark passage, each with the items it holds."""
    configure_session(spark)
    root = data_dir.rstrip("/")
    found = contaminated(scan_table(spark, f"{root}/documents.parquet"), scan_table(spark, f"{root}/benchmark.parquet"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
