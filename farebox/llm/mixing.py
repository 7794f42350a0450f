"""Mixing sources to target weights.

Every source gets a budget of words. Whole passes over the source use up most
of it; what remains is a subset-sum problem over the source's histogram of
document lengths, so its size does not depend on the number of documents.
Documents of one length are then picked in seeded order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.llm.storage import stored, with_row_keys
from farebox.llm.words import word_counts

# No document is taken more often than this.
MOST_COPIES = 3
# Words of a budget that are left for the exact search.
FITTED_WORDS = 4096
# Documents of one source and length that are put in order together.
ORDERED_TOGETHER = 20_000


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or nearly.

    ``counts`` says how many there are. ``budget`` is at most the sum of all lengths. An even share of every
    length comes first, then longer documents, then a bounded knapsack over
    the last few thousand words.
    """
    total = int(lengths @ counts)
    if not total:
        return np.zeros_like(counts)
    taken = counts * budget // total if total * int(counts.max()) < 2**62 else np.floor(counts * (budget / total))
    taken = taken.astype(np.int64)
    left = budget - int(lengths @ taken)
    for i in np.argsort(-lengths, kind="stable"):
        if left - FITTED_WORDS >= lengths[i] > 0:
            more = min(int(counts[i] - taken[i]), (left - FITTED_WORDS) // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    # Bit s of ``sums`` says that some choice so far adds up to s words.
    sums, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in np.flatnonzero((lengths > 0) & (lengths <= left) & (taken < counts)):
        spare, copies = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare and not sums >> left & 1:
            copies = min(copies, spare)
            steps.append((sums, i, copies))
            sums |= sums << copies * int(lengths[i]) & mask
            spare, copies = spare - copies, 2 * copies
    best = sums.bit_length() - 1
    for before, i, copies in reversed(steps):
        if not before >> best & 1:
            taken[i] += copies
            best -= copies * int(lengths[i])
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Words wanted of each source: shares by weight, never above ``MOST_COPIES`` times its own words.

    ``weights`` repeat over the sources in code point order, null last. What a
    full source cannot take is shared among the others by weight. Works on one
    row per source.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * MOST_COPIES
    everything = Window.partitionBy(F.lit(0))
    # From the source that fills up first: the level that the others reach once it is full.
    filled = everything.orderBy(most / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(filled), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def _plan(histogram: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and further documents per length, for the histogram of one source."""
    lengths, counts = histogram["size"].to_numpy(), histogram["n"].to_numpy()
    size, target = int(histogram["source_size"].iloc[0]), float(histogram["target"].iloc[0])
    passes = min(int(target // size), MOST_COPIES) if size else 0
    rest = round(target) - passes * size
    more = fit_counts(lengths, counts * (MOST_COPIES - passes), rest) if rest > 0 else np.zeros_like(counts)
    return histogram[["source_no", "size"]].assign(n=counts, passes=passes + more // counts, more=more % counts)


def mix_sources(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """Decide how much of every document a mix takes so that sources reach their targets.

    ``documents`` needs ``doc_id`` (unique), ``text`` and ``source``; other columns
    are ignored, and rows without ``doc_id`` are left out. A null text has no word, and a null source is a
    source of its own. Together the sources give as many words as they have.
    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken`` (words taken, repeats counted: a multiple of
    ``size``). The same documents and seed give the same mix.
    """
    return _mix(documents.filter("doc_id is not null"), "doc_id", weights, seed)


def _mix(documents: DataFrame, key: str, weights: Sequence[int], seed: int) -> DataFrame:
    """The mix of rows told apart by column ``key``, which the result calls ``doc_id``.

    Rows are drawn by a hash of their ``doc_id``, or of their text if it is null, so the choice does not depend
    on how they are stored.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[:3], pa.array(word_counts(batch.column(3)))],
                                  names=["doc_id", "draw", "source", "size"])

    doc_id = F.col("doc_id").cast("long")
    draw = F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), F.col("text")))
    sized = stored(documents.select(F.col(key).cast("long").alias("doc_id"), draw.alias("draw"),
                                    F.col("source").cast("string"), "text")
                   .mapInArrow(sizes, "doc_id long, draw long, source string, size long"), "sizes")
    targets = stored(source_targets(sized, weights), "targets")
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "draw", "size", "source_no", "source_size", "target")
    plan = (numbered.groupBy("source_no", "size", "source_size", "target").agg(F.count("*").alias("n"))
            .groupBy("source_no").applyInPandas(_plan, "source_no int, size long, n long, passes int, more long"))
    plan = stored(plan, "plan")

    # Documents of one source and length are ordered in parts, so that a very common length needs no large sort.
    part = F.pmod("draw", F.ceil(F.col("n") / ORDERED_TOGETHER))
    planned = numbered.join(plan, ["source_no", "size"]).withColumn("part", part)
    before = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (planned.groupBy("source_no", "size", "part").agg(F.count("*").alias("n_part"), F.max("more").alias("m"))
              .withColumn("quota", F.col("m") - F.coalesce(F.sum("n_part").over(before), F.lit(0)))
              .select("source_no", "size", "part", "quota"))
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("draw", "doc_id"))
    chosen = (rank <= F.col("quota")).cast("long")
    return (planned.join(quotas, ["source_no", "size", "part"])
            .withColumn("taken", F.col("size") * (F.col("passes") + chosen))
            .select("doc_id", "size", "source_size", "target", "taken"))


def take_mix(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: every row as often as it is taken, with all its columns; ``doc_id`` may be null or repeated."""
    keyed, key = with_row_keys(documents, "keyed-documents")
    copies = _mix(keyed, key, weights, seed).filter("taken > 0").select(
        F.col("doc_id").alias(key), F.explode(F.sequence(F.lit(1).cast("long"), F.expr("taken div size")))).select(key)
    return keyed.join(copies, key).drop(key)
