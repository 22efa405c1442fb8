"""How probable a text is, by logistic context mixing.

The model predicts a text bit by bit. For each bit, predictors for the last few bytes and
for the word so far look up what followed there in the training texts; a gate picks the weights that
combine them, by how many contexts were seen before. The weights are learned online, in
passes over texts that the predictors have not seen, each pass refining the last.

A text is read as its lower-cased words, each with a space after it, and an end mark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.frames import stored
from attrition.llm.linear import sigmoid
from attrition.llm.textbytes import NOT_SPACE, Words, mix, segments
from attrition.llm.toxicity import held_out
from attrition.sources.tables import read_table

#: Context lengths in bytes; one more predictor reads the word so far.
ORDERS = (1, 2, 3, 4)
REACH = 6
PREDICTORS = len(ORDERS) + 1
TABLE_BITS = 23
GATES = 8 * (PREDICTORS + 1)
PASSES = 3
#: Learning rate of the first pass; the k-th has a k-th of it.
RATE = 0.3
#: Text bytes that are scored together; a block needs the counts of its own words only.
BLOCK_BYTES = 8 << 20
#: Packed bytes whose predictions are worked out at once, so few that the arrays for them stay in a core's cache.
SCORED_GRAMS = 1 << 14
#: Text bytes that are packed at once, and those whose equal contexts are put together before Spark adds them up.
MERGED_BYTES, COUNTED_BYTES = 2 << 20, 8 << 20
END_WORD = np.uint64(0x1F0A1F0A1F0A1F0A)
_LN10 = np.log(10)


def contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the six before it, packed, and where the texts start."""
    after = np.cumsum(words.end - words.start + 1)
    ends = np.concatenate([[0], after])[words.first] + np.arange(len(words.first))
    text, inside = np.full(ends[-1] + REACH + 1, 0x20, dtype=np.uint8), np.ones(ends[-1], dtype=bool)
    inside[after - 1 + np.repeat(np.arange(len(words.count)), words.count)] = inside[ends[1:] - 1] = False
    text[REACH + 1:][inside] = words.data[NOT_SPACE[words.data]]
    text[REACH + ends[1:]] = 0x0A
    # Eight bytes up to and including each one, read as one number; the first of them is not used.
    packed = np.ndarray(ends[-1], ">u8", text, strides=(1,)).astype(np.uint64) & np.uint64((1 << 8 * (REACH + 1)) - 1)
    for t in range(REACH):
        here = ends[:-1] + t
        packed[here[here < ends[1:]]] &= np.uint64((1 << 8 * (t + 1)) - 1)
    return packed, ends


def bits_of(grams: np.ndarray):
    """For each of the eight bits: the bit itself and the table slot of every predictor."""
    symbol, before = grams & np.uint64(0xFF), grams >> np.uint64(8)
    word, inside = np.zeros_like(grams), np.ones(len(grams), dtype=bool)
    for k in range(REACH):
        byte = before >> np.uint64(8 * k) & np.uint64(0xFF)
        inside = inside & (byte != 0x20)
        word |= np.where(inside, byte << np.uint64(8 * k), np.uint64(0))
    seen = [before & np.uint64((1 << 8 * o) - 1) for o in ORDERS] + [word]
    spread = np.uint64(0x9E3779B97F4A7C15)
    hashes = [mix(c * np.uint64(8) + np.uint64(o)) * spread for o, c in enumerate(seen)]
    for b in range(8):
        node = ((symbol >> np.uint64(8 - b)) | np.uint64(1 << b)) * spread
        yield ((symbol >> np.uint64(7 - b)) & np.uint64(1)).view(np.int64), [
            (h + node >> np.uint64(64 - TABLE_BITS)).view(np.int64) for h in hashes]


@dataclass(frozen=True)
class BitMixer:
    """``table`` holds a log-odds for each slot, in 1/256; 0 means never seen."""

    table: np.ndarray
    weights: np.ndarray

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each packed byte after its context."""
        total = np.zeros(len(grams))
        for i in range(0, len(grams), SCORED_GRAMS):
            part = total[i:i + SCORED_GRAMS]
            # log(1 + e^z) is max(z, 0) + log(1 + e^-|z|); the eight logarithms are taken as one.
            product = np.ones(len(part))
            for b, (bit, slots) in enumerate(bits_of(grams[i:i + SCORED_GRAMS])):
                odds = [self.table.take(s) for s in slots]
                seen = sum((o != 0).view(np.int8) for o in odds)
                z = sum(w.take(seen) * o for w, o in zip(self.weights[b::8].T / 256, odds)) * (1 - 2 * bit)
                part -= np.maximum(z, 0)
                product *= 1 + np.exp(-np.abs(z))
            part -= np.log(product)
        return total

    def inputs(self, slots: list[np.ndarray], bit: int) -> tuple[np.ndarray, np.ndarray]:
        odds = np.stack([self.table[s] for s in slots])
        return odds / 256, (odds != 0).sum(axis=0) * 8 + bit

    def learn(self, grams: np.ndarray, counts: np.ndarray, rate: float = RATE, batch: int = 256) -> np.ndarray:
        """Weights after one online pass over ``grams``, which occur ``counts`` times."""
        w = self.weights.copy()
        for i in range(0, len(grams), batch):
            n = counts[i:i + batch]
            for b, (bit, slots) in enumerate(bits_of(grams[i:i + batch])):
                odds, gate = self.inputs(slots, b)
                z = np.einsum("ij,ij->j", w[gate].T, odds)
                step = n * (bit - sigmoid(z))
                share = np.bincount(gate, n, minlength=GATES)
                for o in range(PREDICTORS):
                    w[:, o] += rate * np.bincount(gate, step * odds[o], minlength=GATES) / np.maximum(share, 1)
        return w


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram``, and how often it occurs in texts for the predictors and for the weights.

    ``docs`` has ``text`` and ``part`` (0: predictors, 1: weights).
    """
    def counted(held):
        found, n = np.unique(np.concatenate(held), return_counts=True)
        first = np.where(found & np.uint64(1), 0, n)
        return pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(1)).view(np.int64)), pa.array(first), pa.array(n - first)],
                                          names=["gram", "seen", "new"])

    def count(batches):
        held = []
        for batch in batches:
            part = batch.column("part").to_numpy(zero_copy_only=False)
            for i, j in segments(batch.column("text"), MERGED_BYTES):
                packed, starts = contexts(Words(batch.column("text").slice(i, j - i)))
                held.append(packed << np.uint64(1) | np.repeat(part[i:j], np.diff(starts)).astype(np.uint64))
                if sum(map(len, held)) > COUNTED_BYTES:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    return (docs.select("text", "part").mapInArrow(count, "gram long, seen long, new long")
            .groupBy("gram").agg(F.sum("seen").alias("seen"), F.sum("new").alias("new")))


def predictor_table(grams: DataFrame, count: str) -> np.ndarray:
    """The log-odds of a 1 in each table slot, from grams that occur ``count`` times."""
    def add(batches):
        found = np.zeros((1 << TABLE_BITS, 2), dtype=np.int64)
        for batch in batches:
            n = batch.column(1).to_numpy()
            for bit, slots in bits_of(batch.column(0).to_numpy().view(np.uint64)):
                for s in slots:
                    np.add.at(found.reshape(-1), 2 * s + bit, n)
        used = np.flatnonzero(found.any(axis=1))
        for i in range(0, len(used), 1 << 18):
            part = used[i:i + (1 << 18)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(found[part, 0]), pa.array(found[part, 1])],
                names=["slot", "zeros", "ones"])

    counts = (grams.select("gram", F.col(count).alias("n")).where("n > 0").mapInArrow(add, "slot int, zeros long, ones long")
              .groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")))
    odds = F.log((F.col("ones") + 0.3) / (F.col("zeros") + 0.3))
    found = counts.select("slot", F.when(odds < 0, F.floor(256 * odds)).otherwise(F.ceil(256 * odds) + 1)
                          .cast("short").alias("odds")).toArrow()
    table = np.zeros(1 << TABLE_BITS, dtype=np.int16)
    table[found["slot"].to_numpy()] = found["odds"].to_numpy()
    return table


def fit_mixer(docs: DataFrame, passes: int = PASSES, rate: float = RATE) -> BitMixer:
    """Fit on ``docs`` (text, part).

    Each partition learns weights from its own grams in an online pass; the mean of all
    starts the next pass. In the end the predictors also get the texts that the weights had.
    """
    grams = stored(gram_counts(docs), "grams")
    sc = docs.sparkSession.sparkContext
    model = BitMixer(predictor_table(grams, "seen"), np.full((GATES, PREDICTORS), 0.3))
    for turn in range(1, passes + 1):
        shared = sc.broadcast(model)

        def learn(batches, rate=rate / turn):
            for batch in batches:
                n = batch.column("new").to_numpy().astype(float)
                w = shared.value.learn(batch.column("gram").to_numpy().view(np.uint64), n, rate)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(w.size, dtype=np.int32)), pa.array(w.ravel()), pa.array(np.full(w.size, n.sum()))],
                    names=["place", "weight", "n"])

        # Grams in the order of their hashes, so that every batch is a mixture.
        mixed = grams.where("new > 0").select("gram", "new").repartition("gram").sortWithinPartitions(F.xxhash64("gram"))
        found = (mixed.mapInArrow(learn, "place int, weight double, n double").groupBy("place")
                 .agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).toArrow())
        weights = model.weights.ravel().copy()
        weights[found["place"].to_numpy()] = found["weight"].to_numpy()
        model = BitMixer(model.table, weights.reshape(GATES, PREDICTORS))
    return BitMixer(predictor_table(grams.withColumn("all", F.col("seen") + F.col("new")), "all"), model.weights)


def token_rows(words: Words) -> np.ndarray:
    """The hash of every token: the words of each text, then its end."""
    return np.insert(words.hashes(), words.first[1:], END_WORD)


def count_tokens(texts: pa.Array, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of ``texts`` and how often each occurs in those with weight 1."""
    tokens, counts = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for i, j in segments(texts, MERGED_BYTES):
        words = Words(texts.slice(i, j - i))
        found, back = np.unique(token_rows(words), return_inverse=True)
        tokens.append(found)
        counts.append(np.bincount(back, np.repeat(weight[i:j], words.count + 1), minlength=len(found)))
    found, back = np.unique(np.concatenate(tokens), return_inverse=True)
    return found, np.bincount(back, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct ``values``. For millions of numbers, sorting is much faster than ``np.unique``, which hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def places(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each of ``values`` stands in ``found``, which is sorted and has all of them."""
    shift = np.uint64(62 - len(found).bit_length())
    slots = [(x * np.uint64(0x9E3779B97F4A7C15) >> shift).view(np.int64) for x in (found, values)]
    table = np.zeros(1 << 64 - int(shift), dtype=np.int32)
    table[slots[0]] = np.arange(len(found))
    out = table[slots[1]]
    # Where several share a slot, the last has it; the others are searched for.
    others = np.flatnonzero(found[out] != values)
    out[others] = np.searchsorted(found, values[others])
    return out


def score_texts(docs: DataFrame, train: str = "train") -> DataFrame:
    """Score every row of ``docs``; rows where ``train`` is true are learned from.

    Adds ``n_tokens``, ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed token counts), ``score`` (by the mixer) and
    ``bits_per_byte``. A null text is empty and has the end mark only.

    Documents meet the counts of their words in blocks of about 8 MB of text, so the
    vocabulary, which grows with the corpus, is never in one place.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    learned = docs.where(F.col(train)).select("text", (fold == 0).cast("int").alias("part"))
    shared = docs.sparkSession.sparkContext.broadcast(fit_mixer(learned))

    def vocabulary(batches):
        for batch in batches:
            found, n = count_tokens(batch.column("text"), np.ones(batch.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["token", "n"])

    all_tokens, vocabulary_size = (learned.select("text").mapInArrow(vocabulary, "token long, n long").groupBy("token")
                            .agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("*")).first())
    all_tokens = all_tokens or 0
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    blocked = docs.select("doc_id", "text", F.col(train).alias("train")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def tokens_of_block(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        found, n = count_tokens(texts, table["train"].to_numpy().astype(float))
        return pa.table({"block": pa.array(np.full(len(found), table["block"][0].as_py())),
                         "token": pa.array(found.view(np.int64)), "n": pa.array(n)})

    counts = (blocked.groupBy("block").applyInArrow(tokens_of_block, "block long, token long, n long")
              .select("block", "token", F.sum("n").over(Window.partitionBy("token")).alias("n")))
    log_total = np.log10(all_tokens + 0.5 * (vocabulary_size + 1))

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        texts, parts, rows = table["text"].combine_chunks(), [], []
        tokens = known["token"].to_numpy().view(np.uint64)
        order = np.argsort(tokens)
        tokens, n = tokens[order], known["n"].to_numpy()[order]
        for i, j in segments(texts, MERGED_BYTES):
            words = Words(texts.slice(i, j - i))
            c = n[places(tokens, token_rows(words))]
            first = words.first[:-1] + np.arange(j - i)
            packed, starts = contexts(words)
            # Swapped, bytes with the same last context stand together, and so do their table slots.
            parts.append((packed.byteswap(), starts))
            rows.append([words.count + 1, np.add.reduceat((c > 0).astype(np.int64), first),
                         np.add.reduceat(np.log10(c + 0.5), first) - (words.count + 1) * log_total])
        grams = distinct(np.concatenate([distinct(packed) for packed, _ in parts]))
        logs = shared.value.log_probability(grams.byteswap())
        for row, (packed, starts) in zip(rows, parts):
            found = np.add.reduceat(logs[places(grams, packed)], starts[:-1]) / _LN10
            row += [found, -found * np.log2(10) / np.diff(starts)]
        columns = [np.concatenate(c) for c in zip(*rows)]
        return pa.table([table["doc_id"], table["train"], *map(pa.array, columns)], names=names)

    names = ["doc_id", "train", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
    schema = docs.select("doc_id").schema.add("train", "boolean")
    for name in names[2:]:
        schema = schema.add(name, "long" if name.startswith("n_") else "double")
    return blocked.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema).withColumn(
        "train_tokens", F.lit(all_tokens).cast("long"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs.withColumn("train", ~held_out(F.col("doc_id"), 5, 1)))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
