"""Document fingerprints by winnowing, in Spark's own functions.

Every run of ``GRAM`` bytes is hashed; of every ``WINDOW`` neighbouring hashes the
smallest is kept with its position, the rightmost if several are equal. Two
texts that share ``GRAM + WINDOW - 1`` bytes in a row share a kept hash, and its
positions say where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 12, 16
# A text and its rest beyond some byte share every window that starts this far before it.
OVERLAP = GRAM + WINDOW - 2
# Windows that are worked on together; keeps memory even for very long texts.
_BLOCK = 1024
_PLACES = 2 * _BLOCK

# Most ranges of ids that ``with_next`` cuts a table into, and rows of a range in smaller tables.
RANGES, RANGE_ROWS = 4096, 4000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _least_at(distance: int) -> Callable[[Column], Column]:
    """The lesser of every value and the one ``distance`` places later, where there is one."""
    def pairs(values: Column) -> Column:
        later = F.slice(values, distance + 1, F.greatest(F.size(values), F.lit(1)))
        return F.zip_with(values, later, lambda a, b: F.least(a, b))
    return pairs


def winnow(data: Column, offset: Column | int = 0) -> Column:
    """Marks of a binary column in order of position: hash in the upper, position in the lower 32 bits.

    ``offset`` is added to positions. Data with fewer than ``WINDOW`` grams has
    one mark, data shorter than a gram is a gram itself, and empty data has none.
    """
    def least_hashes(part: Column) -> Column:
        # Hash above, place below, counted backwards: the least number is the rightmost least hash.
        least, distance = F.transform(
            F.sequence(F.lit(0), F.greatest(F.octet_length(part) - GRAM, F.lit(0))),
            lambda i: F.shiftleft(F.xxhash64(F.substring(part, i + 1, F.lit(GRAM))).bitwiseAND(0xFFFFFFFF), 11)
            + (_PLACES - 1 - i)), 1
        while distance < WINDOW:
            least = _let(least, _least_at(distance))
            distance *= 2
        return _let(least, lambda values: F.array_distinct(
            F.slice(values, 1, F.greatest(F.size(values) - (WINDOW - 1), F.lit(1)))))

    def marks(whole: Column) -> Column:
        last = F.greatest(F.octet_length(whole) - OVERLAP - 1, F.lit(0))
        return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), last, F.lit(_BLOCK)), lambda start: F.transform(
            _let(F.substring(whole, start + 1, F.lit(_BLOCK + OVERLAP)), least_hashes),
            lambda mark: F.shiftleft(F.shiftright(mark, 11), 32)
            + (start + offset + _PLACES - 1 - mark.bitwiseAND(_PLACES - 1))))))

    return F.when(F.octet_length(data) > 0, _let(data, marks)).otherwise(F.array().cast("array<bigint>"))


def gram_hashes(marks: Column) -> Column:
    """The distinct hashes of marks."""
    return F.array_distinct(F.transform(marks, lambda mark: F.shiftrightunsigned(mark, 32)))


def likeness(a: Column, b: Column) -> Column:
    """Common share of two arrays of distinct hashes, from 0 to 1; two empty ones are equal."""
    joint = F.size(F.array_union(a, b))
    return F.when(joint == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / joint)


def as_text(marks: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for every kept hash, in order of position."""
    return F.array_join(F.transform(marks, lambda mark: F.lpad(F.hex(F.shiftrightunsigned(mark, 32)), 8, "0")), "")


def fingerprints(documents: DataFrame) -> DataFrame:
    """Winnowed marks of every text: ``doc_id`` and ``marks``; a null or empty text has none."""
    return documents.select("doc_id", winnow(F.coalesce("text", F.lit("")).cast("binary")).alias("marks"))


def id_ranges(documents: DataFrame) -> tuple[Column, DataFrame]:
    """Ranges of ``doc_id`` with about equally many rows, and where the first row after each range lies.

    Returns the number of a row's range, and a table ``doc_id``, ``also_in`` of
    the largest id of every range with the range that follows upwards (after
    the highest: the lowest). It has at most ``RANGES`` rows.
    """
    ids = documents.select("doc_id")
    ranges = max(1, min(RANGES, ids.count() // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    bounds = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []))
    number = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("doc_id"))) if bounds else F.lit(0)
    tops = ids.groupBy(number.alias("range")).agg(F.max("doc_id")).orderBy("range").collect()
    above = [row[0] for row in tops[1:] + tops[:1]]
    return number, documents.sparkSession.createDataFrame(
        [(row[1], to) for row, to in zip(tops, above, strict=True)], "doc_id long, also_in int")


def compare_with_next(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from a different one.

    The edited text has its last third of code points replaced by the beginning
    of the next document, by falling ``doc_id`` (after the last: the first).
    ``documents`` needs ``doc_id`` (integer, unique; rows without it are left out)
    and ``text`` (null counts as empty). Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document.

    Texts are shuffled once, by ranges of ids; the last row of a range finds its
    next document in a copy.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).filter(
        "doc_id is not null")
    number, tops = id_ranges(rows)
    placed = rows.join(F.broadcast(tops), "doc_id", "left").select(
        "doc_id", "text", F.posexplode(F.array_compact(F.array(number, "also_in"))).alias("copy", "range"))
    falling = Window.partitionBy("range").orderBy("copy", F.desc("doc_id"))

    n_chars, third = F.char_length("text"), F.expr("char_length(text) div 3").cast("int")
    texts = placed.withColumn("next_text", F.coalesce(F.lead("text").over(falling), F.lit(""))).select(
        "doc_id", "copy", "range", n_chars.cast("long").alias("n_chars"),
        F.col("text").cast("binary").alias("text"),
        F.octet_length(F.left("text", n_chars - third)).alias("same"),
        F.concat(F.left("text", n_chars - third), F.left("next_text", third)).cast("binary").alias("edited"))
    # Both texts begin alike, so the marks of that part are made once. A text that ends with it has no windows beyond,
    # and what follows the last whole window would be taken for a short text.
    beyond = F.least(F.octet_length("text"), F.octet_length("edited")) > F.col("same")
    alike = F.when(beyond & (F.col("same") > OVERLAP), F.col("same")).otherwise(0)
    rest = F.greatest(alike - OVERLAP, F.lit(0))
    shared = texts.withColumn("alike", alike).withColumn("rest", rest).withColumn(
        "marks", winnow(F.substring("text", F.lit(1), F.col("alike"))))
    marked = shared.select(
        "doc_id", "copy", "range", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        *(F.array_union("marks", winnow(F.substring(name, F.col("rest") + 1, F.octet_length(name)), F.col("rest")))
          .alias(f"{name}_marks") for name in ("text", "edited")))
    hashed = marked.withColumn("hashes", gram_hashes(F.col("text_marks")))
    compared = hashed.withColumn("next_hashes", F.lead("hashes").over(falling))
    return compared.filter("copy = 0").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text_marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), gram_hashes(F.col("edited_marks"))).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
