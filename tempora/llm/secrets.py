"""Find credentials in texts, and tell live-looking ones from examples by who owns copies of them.

Everything runs as SQL expressions.  Fixed patterns give the base findings.  Every candidate's value is hashed, and its
distinct repositories and owners are counted over the different texts of the whole corpus: a value that many owners
wrote into texts of their own is a copied example, a value that few have is likely a live credential, however often one
text with it was copied.  That also decides on long mixed tokens outside any assignment, which no pattern could call a
secret by itself.

A text can hold any number of findings: each becomes a row, and places are running sums over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.common import stored

#: Kind, pattern with what leads to the value and the value, least length of the value.  The last kind needs the ownership count.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"()(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"()([0-9a-f]{24,})", 24),
    ("owned", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])()([A-Za-z0-9+/_-]{24,})", 24),
]
BASE = [kind for kind, *_ in KINDS[:3]]
#: A value that different texts of more owners, in more repositories, hold is an example.  Two or three may share a live one.
SHARED = 4
_MARK = "\x01"
#: Characters of a text that are cut at a time.
_CHUNK = 4096


def matches(text: Column, pattern: str, least: int) -> Column:
    """Non-overlapping matches from left to right: the characters before, leading to and in the value, its hash, if it is long enough.

    Marks are put around each match and the text is cut at them: every third part is a match's value, the one before
    it what leads to the value.  A mark that a text already holds is changed first, which moves nothing.
    """
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, "\x02"), pattern, f"{_MARK}$1{_MARK}$2{_MARK}"), _MARK)
    measured = F.transform(parts, lambda x: F.struct(F.char_length(x).alias("size"), F.xxhash64(x).alias("hash")))
    found = F.transform(F.array(measured), lambda all: F.transform(F.sequence(F.lit(1), F.floor(F.size(all) / 3).cast("int")), lambda i: _match(all, i, least)))[0]
    return F.when(text.rlike(pattern), found)


def _match(parts: Column, i: Column, least: int) -> Column:
    before, lead, value = (F.get(parts, i * 3 - n) for n in (3, 2, 1))
    return F.struct(before["size"].alias("gap"), lead["size"].alias("lead"), value["size"].alias("size"), value["hash"].alias("hash"), (value["size"] >= least).alias("long"))


def findings(documents: DataFrame, repository: str, owner: str) -> tuple[DataFrame, DataFrame]:
    """Stored: every row's number ``row`` with its ``doc_id``, and ``row, rank, kind, start, stop, owners, repositories, live`` of its findings.

    ``rank`` is the place of the kind in ``KINDS``.  Places count characters, the stop is exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.array(*(F.struct(F.lit(i).alias("rank"), matches(text, pattern, least).alias("matches")) for i, (_, pattern, least) in enumerate(KINDS)))
    rows = stored(
        documents.select("doc_id", F.expr(repository).cast("string").alias("repository"), F.expr(owner).cast("string").alias("owner"), F.xxhash64("text").alias("text"), F.filter(found, lambda x: x["matches"].isNotNull()).alias("found"))
        .withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    each = rows.select("row", "repository", F.coalesce("owner", "repository").alias("owner"), "text", F.inline("found")).select("*", F.posexplode("matches").alias("place", "match"))
    stop = F.sum(F.expr("cast(match.gap + match.lead + match.size as long)")).over(Window.partitionBy("row", "rank").orderBy("place"))
    each = each.withColumn("stop", stop).where("match.long").select("row", "rank", "repository", "owner", "text", "match.hash", (F.col("stop") - F.expr("match.lead + match.size")).alias("start"), "stop")
    each = stored(each, "candidates")

    # Drawn anew for each text, so that an owner who copies everything doesn't get all texts.
    drawn = F.struct(F.xxhash64("text", "owner", "repository").alias("draw"), "owner", "repository")
    places = each.groupBy("hash", "text").agg(F.min(drawn).alias("place")).select("hash", "place.owner", "place.repository")
    spread = places.groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    known = each.select("row", "rank", "start", "stop", "hash").join(spread, "hash").withColumn("live", F.least("owners", "repositories") <= SHARED)

    # A long mixed token goes unless it is live and touches no finding of another kind.
    base, order = F.col("rank") < len(BASE), Window.partitionBy("row").orderBy("start", "rank")
    reached = F.max(F.when(base, F.col("stop"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(base, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    apart = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("stop"), F.lit(True))
    known = known.where(base | F.col("live")).withColumn("apart", apart).where(base | F.col("apart"))
    kind = F.element_at(F.lit([k for k, *_ in KINDS]), F.col("rank") + 1)
    return rows.select("row", "doc_id"), known.select("row", "rank", kind.alias("kind"), "start", "stop", "owners", "repositories", "live")


def scan(documents: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """For every row: ``row`` (a number), ``doc_id`` and its ``secrets`` with kind, start, stop, owners, repositories and ``live``.

    ``repository`` and ``owner`` are SQL expressions over the documents; a missing owner counts as an owner of its own
    for each repository.  Copies of one text count once, for one of the places that have it.  ``live`` is true if at most
    ``SHARED`` owners or at most ``SHARED`` repositories have the value.  Missing texts are empty.
    Long mixed tokens are listed only if live and not inside another finding.
    """
    rows, found = findings(documents, repository, owner)
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "stop", "owners", "repositories", "live"))).alias("secrets"))
    return rows.join(listed, "row", "left").withColumn("secrets", F.coalesce("secrets", F.expr("array()").cast(listed.schema["secrets"].dataType)))


def span_list(secrets: Column) -> Column:
    """``kind:start:stop`` of each, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def redacted(documents: DataFrame, repository: str = "source", owner: str = "source", instead: str = "[secret]") -> DataFrame:
    """The documents, all columns, with every live secret replaced; examples that many owners share stay.

    Secrets that overlap are replaced as one.  Rows are matched by id and text, so repeated rows are treated alike;
    missing texts stay missing; ``n_chars``, if there, is counted anew.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    rows, found = findings(documents.select(key.alias("doc_id"), "text", F.expr(repository).alias("repository"), F.expr(owner).alias("owner")), "repository", "owner")
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    gaps = found.where("live").withColumn("begin", F.coalesce(F.max("stop").over(earlier), F.lit(0).cast("long")))
    cuts = gaps.groupBy("row").agg(F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("begin"), F.struct("begin", "start")))).alias("gaps"), F.max("stop").alias("rest"))
    cuts = rows.join(cuts, "row").groupBy(F.col("doc_id").alias("key")).agg(F.first(F.struct("gaps", "rest")).alias("cuts"))

    whole = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), key.alias("key")).join(cuts, "key", "left")
    text = F.col("document.text")
    # Cut within chunks: finding a place in a long text means reading all that comes before it.
    chunks = F.when(F.col("cuts").isNotNull(), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0)))
    whole = whole.withColumn("chunks", chunks)
    kept = F.transform("cuts.gaps", lambda gap: F.concat(_between(F.col("chunks"), gap["begin"], gap["start"]), F.lit(instead)))
    clean = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), _between(F.col("chunks"), F.col("cuts.rest"), F.char_length(text).cast("long"))))
    whole = whole.select("document", clean.alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.char_length("clean").cast(documents.schema["n_chars"].dataType)
    return whole.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns))


def _between(chunks: Column, begin: Column, end: Column) -> Column:
    """The characters from ``begin`` up to ``end`` of a text cut into chunks."""
    numbers = F.sequence(F.floor(begin / _CHUNK), F.floor((end - 1) / _CHUNK))
    first = lambda i: F.greatest(begin - i * _CHUNK, F.lit(0))
    part = lambda i: F.substring(F.get(chunks, i.cast("int")), (first(i) + 1).cast("int"), (end - i * _CHUNK - first(i)).cast("int"))
    return F.when(end > begin, F.array_join(F.transform(numbers, part), "")).otherwise("")
