"""Search for benchmark items inside documents, with DataFrame functions only.

Each item is represented by its smallest shingle hashes.  How many it needs
depends on its size, so items are partitioned by size.  An item of which enough
lies in a document has at least one of them there, however long the document is;
the full shingle sets then decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tables import saved, texts_of
from staffscope.session import work_dir

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75
# With 16 minima an item with over 60 shingles is missed with a chance of 0.25 ** 16; a smaller one never.
MOST_MINIMA = 16
_SPACE = " \t\n\x0b\f\r"


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Documents that hold at least ``percent`` per cent of a benchmark item's shingles.

    Returns ``doc_id, item_id, item_shingles, shared_shingles``, a row for each such
    pair.  Shingles are runs of five lower-case words.  An item of fewer words is one
    shingle, and found where its words follow each other.  Null texts and items without
    words match nothing.  Repeated rows give one pair.
    """
    folder = work_dir(documents.sparkSession, "decontamination")
    texts = texts_of(documents)
    items = saved(_items(benchmark, percent), folder, "items")
    probes = items.select("item_id", "item_key", F.explode("minima").alias("shingle"))
    short = items.where(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect()  # at most four lengths
    lengths = [SHINGLE_WORDS, *sorted(r.n_words for r in short)]
    shingles = reduce(DataFrame.unionAll, (_exploded_shingles(texts, n, "row_key") for n in lengths))
    # Few documents hold an item, so only their ids and texts go on from here.
    candidates = saved(shingles.join(probes, "shingle").select("row_key", "item_key").distinct(),
                       folder, "candidates")
    suspects = (texts.join(candidates.select("row_key").distinct(), "row_key").dropDuplicates(["row_key"])
                .withColumn("words", _words("text"))
                .select("doc_id", "row_key", F.array_distinct(F.concat(*(_shingles("words", n) for n in lengths))).alias("doc_set")))
    return (candidates.join(suspects, "row_key").join(items.drop("minima", "n_words"), "item_key")
            .select("doc_id", "item_id", F.size("item_set").cast("long").alias("item_shingles"),
                    F.size(F.array_intersect("doc_set", "item_set")).cast("long").alias("shared_shingles"))
            .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
            .distinct())


def _items(benchmark: DataFrame, percent: int) -> DataFrame:
    """Each item's shingle set and as many of its minima as its size class needs.

    An item of n shingles may lack n * (100 - percent) / 100 of them, so one more
    minimum than the largest item of its class may lack is certain to be found.
    """
    # Missing words leave a hash as it is, so a short item's only shingle is the hash of all its words.
    whole = F.array(_shingle_at(F.col("words"), F.lit(0), SHINGLE_WORDS))
    sets = (benchmark.where(F.col("item_id").isNotNull())
            .select("item_id", F.xxhash64("item_id", "text").alias("item_key"), _words("text").alias("words"))
            .dropDuplicates(["item_key"])
            .where(F.col("words")[0] != "")
            .select("item_id", "item_key", F.size("words").alias("n_words"),
                    F.when(F.size("words") < SHINGLE_WORDS, whole).otherwise(F.array_distinct(_shingles("words", SHINGLE_WORDS))).alias("item_set")))
    size_class = F.ceil(F.log2(F.size("item_set")))
    needed = F.least(F.floor(F.pow(2.0, size_class) * (100 - percent) / 100) + 1, F.lit(MOST_MINIMA)).cast("int")
    scattered = F.transform("item_set", lambda s: F.struct(F.xxhash64(s, F.lit(1)).alias("rank"), s.alias("shingle")))
    return sets.withColumn("minima", F.slice(F.array_sort(scattered), F.lit(1), needed)["shingle"])


def _words(text: str) -> Column:
    return F.split(F.lower(F.btrim(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(_SPACE))), "[ \\t\\n\\x0B\\f\\r]+")


def _shingle_at(words: Column, i: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words, i + k) for k in range(length)))


def _starts(words: Column, length: int) -> Column:
    """Positions at which a shingle starts, or null without any."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))


def _shingles(words: str, length: int) -> Column:
    words = F.col(words)
    return F.transform(F.coalesce(_starts(words, length), F.array().cast("array<int>")), lambda i: _shingle_at(words, i, length))


def _exploded_shingles(texts: DataFrame, length: int, *keys: str) -> DataFrame:
    """A row for each shingle of each text; the words are split once and hashed in generated code."""
    return (texts.select(*keys, _words("text").alias("words"))
            .select(*keys, "words", F.explode_outer(_starts(F.col("words"), length)).alias("i")).where("i is not null")
            .select(*keys, _shingle_at(F.col("words"), F.col("i"), length).alias("shingle")))
