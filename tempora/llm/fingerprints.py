"""Document fingerprints by consistent weighted sampling, as SQL expressions.

Terms are pairs of neighbouring words, weighted by ``1 + ln(occurrences)``.  Each term draws from two gamma variables
and a uniform one that depend on the term alone; the term with the lowest outcome is the sample, and two texts have the
same sample as often as their generalised Jaccard similarity says.  One draw a term is enough: terms are spread over
``BINS`` bins by their hash and every bin keeps its own lowest, so the cost follows the text and not the bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.common import shuffle_tasks

BINS = 128
_U = "((shiftrightunsigned(xxhash64({t}, {seed}), {shift}) & 2097151) + 0.5) / 2097152"


def _uniform(number: int, term: str = "x.t") -> str:
    """The ``number``-th uniform variable of a term; each hash gives three."""
    return "(" + _U.format(t=term, seed=1 + number // 3, shift=21 * (number % 3)) + ")"


_R = f"(-ln({_uniform(0)} * {_uniform(1)}))"
_C = f"(-ln({_uniform(3)} * {_uniform(4)}))"
_BETA = _uniform(2)
_LOG_WEIGHT = "ln(1 + ln(x.n))"
#: ln a = ln c - r * (floor(ln w / r + beta) - beta + 1); the floor is 0 for a term that occurs once.
_LOG_A = f"(ln({_C}) - {_R} * ((case when x.n = 1 then 0 else floor({_LOG_WEIGHT} / {_R} + {_BETA}) end) - {_BETA} + 1))"
_SAMPLE = f"""cast(shiftleft(pmod(shiftrightunsigned(xxhash64(x.t, 2), 42), {BINS}), 24)
    + least(greatest(({_LOG_A} + 60) * 262144, 0), 16777215) as int)"""


def samples(text: str) -> Column:
    """The lowest sample of each bin that has any, as ``array<int>`` in the order of the bins, for the SQL expression ``text``.

    The upper bits of a number are its bin.  Texts without words, or missing, have no samples.
    """
    return F.expr(f"""
    transform(array(array_remove(split(coalesce({text}, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), '')), words -> case when size(words) = 0 then cast(array() as array<int>) else
      transform(array(sort_array(zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b)))), terms ->
        transform(array(filter(sequence(1, size(terms)), i -> i = size(terms) or terms[i - 1] != terms[i])), ends ->
          transform(array(sort_array(transform(
            transform(ends, (e, i) -> named_struct('t', terms[e - 1], 'n', e - if(i = 0, 0, ends[i - 1]))),
            x -> {_SAMPLE}))), drawn ->
              filter(drawn, (d, i) -> i = 0 or shiftright(drawn[i - 1], 24) != shiftright(d, 24)))[0])[0])[0] end)[0]
    """)


def as_text(drawn: str) -> Column:
    """Six hexadecimal digits for each sample: its bin and 17 bits of the outcome."""
    return F.array_join(F.transform(drawn, lambda x: F.lower(F.lpad(F.hex(F.shiftright(x, 7)), 6, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Share of bins with equal samples among the bins that either text fills; 1 for two texts without words."""
    bins = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 24)), F.transform(b, lambda x: F.shiftright(x, 24))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / bins)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text."""
    return documents.select("doc_id", samples("text").alias("drawn")).select("doc_id", as_text("drawn").alias("fingerprint"))


def compared_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare them and the next document's.

    The next document has the next lower ``doc_id``; after the last comes the first again.  In the edited copy the last
    third of the characters gives way to as many from the beginning of the next text.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Ids are cut into ranges of about equal row counts, and each range also gets the row before its first, so ranges
    are worked on side by side.  A missing id is the lowest; rows with equal ids are ordered by a hash of the text.
    """
    n = 2 * shuffle_tasks(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"))
    cuts = rows.agg(F.percentile_approx("place", [i / n for i in range(1, n)], max(10_000, 20 * n))).first()[0] or []
    number = F.expr(f"size(filter(array({', '.join(f'{c}L' for c in sorted(set(cuts)))}), c -> c < place))")
    tops = sorted(tuple(r) for r in rows.groupBy(number.alias("range")).agg(F.max("place")).collect())
    # The highest row of a range is also the neighbour below the next range, and the highest of all that of the lowest.
    follows = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    above = F.create_map(*(F.lit(x) for pair in follows.items() for x in pair))[F.col("place")] if follows else F.lit(None).cast("int")
    own, copy = F.struct(number.alias("range"), F.lit(1).alias("own")), F.struct(above.alias("range"), F.lit(0).alias("own"))
    dealt = rows.select("*", F.inline(F.filter(F.array(own, copy), lambda x: x["range"].isNotNull()))).repartition("range")

    order = Window.partitionBy("range").orderBy("own", "place", F.xxhash64("text"))
    drawn = dealt.withColumn("drawn", samples("text"))
    pairs = drawn.withColumns({"next": F.lag("text").over(order), "next_drawn": F.lag("drawn").over(order)}).where("own = 1")
    chars = pairs.withColumn("n_chars", F.char_length("text").cast("long"))
    edited = chars.withColumn("edited", F.expr("concat(left(text, cast(n_chars - n_chars div 3 as int)), left(next, cast(n_chars div 3 as int)))"))
    both = edited.withColumn("edited_drawn", samples("edited"))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("drawn").alias("fingerprint"), as_text("edited_drawn").alias("edited_fingerprint"),
        likeness("drawn", "edited_drawn").alias("near_edited"), likeness("drawn", "next_drawn").alias("near_next"),
    )
