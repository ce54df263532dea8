"""Mix text sources to target weights by drawing fixed-length blocks.

The words of each source are laid end to end and cut into blocks.  The mix is a
sequence of slots, dealt to output shards.  A pseudorandom permutation of all
slots decides which source fills which slot, so the source counts of a shard are
multinomial draws without replacement: every shard looks like the whole mix,
while the totals over all shards meet the targets to the block.  A source's slots
take its blocks in the order of another permutation, and start over when it is
used up.  Joining slots and documents by block number gives the words each
document contributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, write_out

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
# Documents of a source are numbered inside buckets of about this many rows.
BUCKET_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, seed: int) -> Column:
    """A pseudorandom permutation of 0 to size - 1, for sizes below 2**42.

    Each round is a bijection: an affine map modulo ``size``, whose factor is a
    prime that doesn't divide it, then an exclusive-or of the values below the
    largest power of two in ``size`` with their own high bits and a key.
    """
    bits = F.floor(F.log2(size.cast("double") + 0.5)).cast("int")
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
    half = F.greatest(F.lit(1), ((bits + 1) / 2).cast("int"))
    x = index
    for turn in range(3):
        key = F.lit((seed * 1_000_003 + turn * 7_919 + 12_345) % 1_048_573).cast("long")
        # A size below 2**42 has at most two of these primes as factors.
        factor = F.when(size % 1_000_003 != 0, F.lit(1_000_003)).when(size % 1_000_033 != 0, F.lit(1_000_033)).otherwise(F.lit(1_000_037)).cast("long")
        x = F.pmod(x * factor + key, size)
        mixed = x.bitwiseXOR(F.call_function("shiftright", x, half)).bitwiseXOR(F.pmod(key, low))
        x = F.when(x < low, mixed).otherwise(x)
    return x


def targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words wanted of each source.

    ``sizes``: one row per ``source`` with its ``source_size``.  The sources, in
    code-point order with null last, take the repeating ``weights``.  Together they
    get ``share`` times all words; none gets more than ``most`` times its own, and
    what that leaves over goes to the others by weight.  The window sees one row
    per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(w).cast("double") for w in weights]), place))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in this order.  If those before one are at their limits and it isn't yet,
    # the rest share by weight at one rate; the true rate is the first that its source can take.
    up = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = up.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rate = (share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rated = weighed.withColumn("rate", rate).withColumn("nth", F.row_number().over(up))
    chosen = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct("nth", "rate"))).over(everyone)["rate"]
    return rated.withColumn("target", F.least(F.col("limit"), F.coalesce(chosen * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def lay_out(documents: DataFrame) -> DataFrame:
    """Add ``start``, the words of the same source before each row, without putting a source into one task.

    ``documents`` has ``row``, ``mark`` (a hash of the row's contents), ``source``
    and ``size``.  Rows fall into buckets by their mark; buckets are numbered by
    their sums, rows inside their bucket.  The order depends on contents alone, so
    reruns agree however the table is partitioned.
    """
    buckets = max(1, documents.count() // BUCKET_ROWS)
    placed = documents.select("row", "mark", "source", "size", F.pmod("mark", F.lit(buckets)).alias("bucket"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), earlier(Window.partitionBy("source").orderBy("bucket")).alias("base"))
    inside = placed.withColumn("offset", earlier(Window.partitionBy("source", "bucket").orderBy("mark", "size", "row")))
    joined = inside.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    return joined.select("row", "source", "size", (F.col("base") + F.col("offset")).alias("start"))


def draw(sources: DataFrame, seed: int = 1) -> DataFrame:
    """Fill the mix's slots: one row per slot with ``shard``, ``source``, ``block`` and ``turn`` (earlier uses of the block).

    ``sources`` has ``source``, ``blocks`` and ``slots``; equal seeds draw equal mixes.
    """
    counted = sources.where("slots > 0")
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    # Runs of slots first, so that many tasks make the slots of a large source.  They are few and small until then, so
    # the number of tasks is set: Spark would put all runs into one.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = counted.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SHARD_SLOTS)))).repartition(tasks, "source", "run")
    slots = runs.withColumn("n", F.explode(F.sequence(F.col("run") * SHARD_SLOTS, F.least(F.col("slots"), (F.col("run") + 1) * SHARD_SLOTS) - 1)))
    return slots.select(
        F.floor(permuted(F.col("first") + F.col("n"), F.col("all_slots"), seed) / SHARD_SLOTS).alias("shard"), "source",
        permuted(F.pmod("n", "blocks"), F.col("blocks"), seed + 1).alias("block"), F.floor(F.col("n") / F.col("blocks")).alias("turn"))


def _sized(documents: DataFrame, key: str, text: str, source: str, *more: Column) -> DataFrame:
    """Number the rows, count their words and write that out, so that the numbers stay."""
    return write_out(
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.xxhash64(key, text).alias("mark"), F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"), F.col(key).alias("key"), *more),
        "sizes")


def _wanted(sized: DataFrame) -> DataFrame:
    """Target, block length and slots of each source."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    wanted = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn("blocks", blocks)
    slots = F.when(F.col("blocks") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long")
    return write_out(wanted.withColumn("slots", slots).withColumn("length", F.ceil(F.col("source_size") / F.greatest(F.lit(1), "blocks"))), "targets")


def pieces(sized: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    """What the mix takes: ``row``, ``shard``, ``turn``, ``from_word`` and ``words`` for each drawn block that a document overlaps."""
    lengths = wanted.select(F.col("source").alias("s"), "length")
    laid = lay_out(sized.where("size > 0")).join(lengths, F.col("source").eqNullSafe(F.col("s"))).withColumn("stop", F.col("start") + F.col("size"))
    parts = laid.select("row", "source", "start", "stop", "length", F.explode(F.sequence(F.floor(F.col("start") / F.col("length")), F.floor((F.col("stop") - 1) / F.col("length")))).alias("at"))
    drawn = draw(wanted, seed).select(F.col("source").alias("s"), "shard", "block", "turn")
    low, high = F.greatest("start", F.col("at") * F.col("length")), F.least("stop", (F.col("at") + 1) * F.col("length"))
    # The slots grow with the corpus, which Spark can't tell from the sources they are made of: never broadcast them.
    joined = parts.join(drawn.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("block")))
    return joined.select("row", "shard", "turn", (low - F.col("start")).alias("from_word"), (high - low).alias("words"))


def taken_words(documents: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per document: the key, ``size``, ``source_size``, ``target``
    (of its source) and ``taken`` (words, repeats counted).  Null and empty texts
    have size 0 and give nothing; null is a source of its own.
    """
    sized = _sized(documents, key, text, source)
    wanted = _wanted(sized)
    taken = pieces(sized, wanted, seed).groupBy("row").agg(F.sum("words").alias("taken"))
    known = wanted.select(F.col("source").alias("s"), "source_size", "target")
    return sized.join(known, F.col("source").eqNullSafe(F.col("s"))).join(taken, "row", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_texts(documents: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1) -> DataFrame:
    """The mix itself, with the columns of ``documents``: each row's text is what one turn through its source takes of a document.

    A document that two turns use comes twice; one of which no block was drawn is left out.
    """
    sized = _sized(documents, key, text, source, F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    used = pieces(sized.drop("document"), _wanted(sized), seed).groupBy("row", "turn").agg(
        F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("from_word", "words"))).alias("parts"))
    body = F.col("document")[text]
    words = F.regexp_extract_all(body, F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform("parts", lambda p: F.array_join(F.slice("all_words", (p["from_word"] + 1).cast("int"), p["words"].cast("int")), ""))
    whole = F.col("words") == F.col("size")
    joined = sized.select("row", "size", "document").join(used, "row").withColumn("all_words", F.when(~whole, words))
    mixed = F.when(whole, body).otherwise(F.array_join(cut, ""))
    return joined.select(*[(mixed if c == text else F.col("document")[c]).alias(c) for c in documents.columns])
