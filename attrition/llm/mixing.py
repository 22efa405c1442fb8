"""Mix sources to target weights, in DataFrame functions alone.

Each source is an endless stream: its documents in a random but fixed order, again and
again, cut into blocks of words. A source's target says how many blocks the mix takes.
A splitting tree hands the blocks out to the output shards: at each node a draw without
replacement (multivariate hypergeometric) says how many blocks of each source go left,
so every shard has the mix's own proportions up to chance and no block is used twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.frames import lookup, set_aside, stored
from attrition.llm.lines import WORD
from attrition.sources.tables import read_table

BLOCK_WORDS = 4096
SHARD_BLOCKS = 1024
#: No source gives more than this many times its own words.
MOST_PASSES = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def source_targets(sizes: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, weight, source_size): words to take from each source.

    The targets add up to all sizes and follow the weights, but none exceeds ``most`` times
    its source's size; what is above goes to the others by weight until none is above.
    Every pass sums up the small table of sources.
    """
    limit = most * F.col("source_size")
    total, level = float(sizes.agg(F.sum("source_size")).first()[0] or 0), 0.0
    while True:
        full = limit <= level * F.col("weight")
        rest, weights = sizes.agg(F.lit(total) - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        if not weights or not total or rest / weights <= level:
            break
        level = rest / weights
    return sizes.withColumn("target", F.least(limit, level * F.col("weight")).cast("double"))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks are in a draw of ``drawn``, at quantile ``chance``.

    The distribution is summed within 12 standard deviations, beyond which it holds less
    than a double can tell.
    """
    least = F.greatest(F.lit(0), drawn - (total - marked))
    most = F.least(marked, drawn)
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = 12 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 12
    start = F.greatest(least, F.floor(mean - spread)).cast("long")
    values = F.sequence(start, F.least(most, F.ceil(mean + spread)).cast("long"))

    def following(k: Column) -> Column:
        return ((marked - k) * (drawn - k).cast("double")
                / ((k + 1) * F.greatest(total - marked - drawn + k + 1, F.lit(1)).cast("double")))

    def running(goal: Column) -> Column:
        zero = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))
        return F.aggregate(values, zero, lambda s, k: F.struct(
            (s["weight"] * following(k)).alias("weight"), (s["sum"] + s["weight"]).alias("sum"),
            (s["below"] + (s["sum"] + s["weight"] <= goal).cast("long")).alias("below")))

    return _let(running(F.lit(0.0))["sum"] * chance,
                lambda goal: F.least(most, start + running(goal)["below"]).cast("long"))


def split_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Hand out the blocks of each source: ``place``, ``block`` and ``shard`` of every block.

    ``sources`` has ``place`` (1, 2, ...) and ``blocks``. One row holds a node of the tree
    with what each source has in it; every level doubles the rows.
    """
    root = F.transform(F.array_sort(F.collect_list(F.struct("place", "blocks"))), lambda s: s["blocks"])
    nodes = sources.agg(root.alias("quota")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "quota",
        F.transform("quota", lambda q: F.lit(0).cast("long")).alias("first"),
        F.aggregate("quota", F.lit(0).cast("long"), lambda a, b: a + b).alias("all"))
    everything = F.col("all")

    def upto(shard: Column) -> Column:
        return F.floor(everything * shard / shards).cast("long")

    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        start = F.struct((upto(F.col("high")) - upto(F.col("low"))).alias("rest"),
                         (upto(middle) - upto(F.col("low"))).alias("room"), F.array().cast("array<long>").alias("left"))

        def draw(s: Column, i: Column) -> Column:
            marked = F.element_at("quota", i)
            chance = (F.pmod(F.xxhash64(F.lit(seed), "low", "high", i), F.lit(1 << 52)) + 0.5) / (1 << 52)
            return _let(hypergeometric(s["rest"], marked, s["room"], chance), lambda k: F.struct(
                (s["rest"] - marked).alias("rest"), (s["room"] - k).alias("room"),
                F.concat(s["left"], F.array(k)).alias("left")))

        drawn = F.when(F.size("quota") > 0, F.aggregate(
            F.sequence(F.lit(1), F.size("quota")), start, draw, lambda s: s["left"])).otherwise(F.col("quota"))
        nodes = nodes.select("*", middle.alias("middle"), F.when(F.col("high") - F.col("low") > 1, drawn).alias("left"))
        minus = F.zip_with("quota", "left", lambda a, b: a - b)
        plus = F.zip_with("first", "left", lambda a, b: a + b)
        halves = F.when(F.col("left").isNull(), F.array(F.struct("low", "high", "quota", "first"))).otherwise(F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("left").alias("quota"), "first"),
            F.struct(F.col("middle").alias("low"), "high", minus.alias("quota"), plus.alias("first"))))
        nodes = nodes.select(F.explode(halves).alias("node"), "all").select("node.*", "all")
    shares = nodes.select(F.col("low").alias("shard"), F.posexplode(F.arrays_zip("quota", "first")))
    runs = shares.select("shard", (F.col("pos") + 1).alias("place"), "col.*").where("quota > 0").join(
        lookup(sources.select("place", "blocks")), "place")
    order = F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("order")
    # A prime above any number of blocks steps through all of them once.
    step = F.pmod(F.col("order") * F.lit((1 << 31) - 1) + F.xxhash64(F.lit(seed), "place") % (1 << 40), "blocks")
    return runs.select("shard", "place", "blocks", order).select("place", step.alias("block"), "shard")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source: str = "source",
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 42) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``pieces`` to every row of ``docs``.

    ``pieces`` says which parts of the document go where: ``shard``, ``pass`` (0 for its
    first use), and ``start`` and ``words`` in words. ``weights`` has a source and its
    ``weight``; by default sources weigh 1, 2, 3, 1, ... in the order of their names, null
    last. Sources without a weight give nothing. Documents without words have no pieces.
    The mix depends on the rows and ``seed`` alone.
    """
    docs, put_back = set_aside(docs, "doc_id", "text", source)
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    new = ("size", "source_size", "target", "pieces")
    sized = docs.select(*(F.col(c) for c in docs.columns if c.lower() not in new),
                        size.alias("size"), key.alias("__key"))
    sources = stored(sized.groupBy(F.col(source).alias("name"))
                     .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "source-sizes")
    place = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last()))  # one row for each source
    sources = sources.withColumn("place", place)
    if weights is None:
        sources = sources.withColumn("weight", (F.col("place") - 1) % 3 + 1)
    else:
        given = weights.select(F.col(source).alias("given"), "weight")
        sources = sources.join(given, F.col("name").eqNullSafe(F.col("given")), "left").drop("given").fillna(0, "weight")
    take = F.round("target").cast("long")
    sources = stored(source_targets(sources).withColumns({
        "take": take, "blocks": F.ceil(take / block_words),
        "buckets": F.ceil(F.sqrt("documents"))}), "source-targets")
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    blocks = split_blocks(sources, max(1, -(-total // shard_blocks)), seed)

    # A source's stream runs through its buckets, which hold as many documents as there are buckets.
    facts = lookup(sources.drop("weight", "documents", "blocks"))
    sized = sized.join(facts, F.col(source).eqNullSafe(F.col("name")), "left").drop("name").withColumn(
        "bucket", F.floor((F.shiftrightunsigned("__key", 11) / float(1 << 53)) * F.col("buckets")))
    buckets = (sized.groupBy("place", "bucket", "source_size", "take").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(Window.partitionBy("place").orderBy("bucket")) - F.col("words")))
    passes = F.explode(F.sequence(
        F.lit(0), F.floor(F.col("take") / F.greatest("source_size", F.lit(1))).cast("int")))
    begin = F.col("pass") * F.col("source_size") + F.col("offset")
    touched = (buckets.select("*", passes.alias("pass"))
               .withColumns({"begin": begin, "stop": F.least(begin + F.col("words"), "take")})
               .where("stop > begin").select("place", "bucket", "pass", F.explode(F.sequence(
                   F.floor(F.col("begin") / block_words), F.floor((F.col("stop") - 1) / block_words))).alias("block")))
    routes = (touched.join(blocks, ["place", "block"]).groupBy("place", "bucket", "pass")
              .agg(F.min("block").alias("first"), F.array_sort(F.collect_list(F.struct("block", "shard"))).alias("to"))
              .groupBy("place", "bucket").agg(F.array_sort(F.collect_list(F.struct("pass", "first", "to"))).alias("routes")))
    offsets = stored(buckets.select("place", "bucket", "offset").join(routes, ["place", "bucket"], "left"), "routes")

    own = Window.partitionBy("place", "bucket").orderBy("__key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("__before", F.sum("size").over(own) - F.col("size")).join(offsets, ["place", "bucket"], "left")
    at = F.col("__before") + F.col("offset")

    def in_pass(route: Column) -> Column:
        a = route["pass"] * F.col("source_size") + at
        b = F.least(a + F.col("size"), "take")

        def piece(k: Column) -> Column:
            low, high = F.greatest(a, k * block_words), F.least(b, (k + 1) * block_words)
            return F.struct(F.get(route["to"], (k - route["first"]).cast("int"))["shard"].alias("shard"),
                            route["pass"].alias("pass"), (low - a).alias("start"), (high - low).alias("words"))

        return F.when(b > a, F.transform(F.sequence(F.floor(a / block_words), F.floor((b - 1) / block_words)), piece)
                      ).otherwise(F.array().cast("array<struct<shard:int,pass:int,start:bigint,words:bigint>>"))

    pieces = F.coalesce(F.flatten(F.transform("routes", in_pass)),
                        F.array().cast("array<struct<shard:int,pass:int,start:bigint,words:bigint>>"))
    return put_back(placed.withColumn("pieces", pieces).select(*(c for c in docs.columns if c.lower() not in new), *new))


def write_order(mixed: DataFrame, seed: int = 42) -> DataFrame:
    """One row for each piece of the mix: ``shard``, ``position`` in it, and the piece's ``text``.

    Within a shard the pieces are in random order. A piece starts with the space before its
    first word, so the pieces of a document join to its text.
    """
    mixed, put_back = set_aside(mixed, "doc_id", "text", "size", "pieces")
    pieces = mixed.select("*", F.explode("pieces").alias("piece")).drop("pieces").select("*", "piece.*").drop("piece")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"), F.lit(0))
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, (F.col("start") + 1).cast("int"), F.col("words").cast("int")), ""))
    return put_back(pieces.withColumns({
        "text": text, "position": F.xxhash64(F.lit(seed), "doc_id", "pass", "start", "text")})).repartition(
            "shard").sortWithinPartitions("shard", "position")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                                    F.size("pieces").alias("n_pieces"))
