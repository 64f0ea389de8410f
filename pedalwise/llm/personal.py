"""Personal data in texts: fixed formats, and contexts learnt from them.

Formats find e-mail and network addresses, card and phone numbers. These seeds
then teach contexts: the words that stand before them. Contexts and the values
seen in them form a graph. Values of a known kind make a context credible,
credible contexts make their other values credible, and so on for a few
rounds. What stands in a context that is credible in the end is personal data
too, even if no format knows it. All of it are built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalwise.llm.storage import materialize, read_documents

# Kinds in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone")

# Characters that mark matches; in texts they count as another control character.
OPEN, CLOSE, DOT, NO_MARK = "\u0001", "\u0002", "\u0003", "\u0004"

# A match can only begin where its run of characters begins or where the last
# match ended, which keeps the search linear in very long runs. For the same
# reason no group repeats without a limit: e-mail addresses are searched with
# the dots inside a host name replaced by DOT.
_LOCAL, _HOST = f"[A-Za-z0-9._%+{DOT}-]", "[A-Za-z0-9-]"
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++{DOT}[A-Za-z0-9{DOT}-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Anything that may identify somebody: a number of any grouping, or a word with
# an at sign.
NUMBER = r"(?<![A-Za-z0-9])[+(]?[0-9][ ().0-9-]*[0-9]"
ADDRESS = r"(?<!\S)[^\s@]++@[^\s@]++"
CANDIDATE_DIGITS = (6, 19)

# Words of context before a value.
CONTEXT_WORDS = 2
ROUNDS = 3
# A context needs so many different seeds of its kind, and this share of all of
# them, which bounds the number of contexts by its inverse for every kind.
LEAST_SEEDS = 5
LEAST_SHARE = 0.001
# Credibility from which a context is used.
CREDIBLE = 0.8
# Running totals are kept in pieces of this length while they grow.
PIECE = 512


def _running_totals(lengths: Column) -> Column:
    """Sum of each element and those before it. Appending copies an array, so
    full pieces are set aside and an append copies one piece at most."""
    piece = "array<bigint>"
    start = F.struct(F.array().cast(f"array<{piece}>").alias("full"), F.array().cast(piece).alias("open"),
                     F.lit(0).cast("long").alias("total"))

    def add(state: Column, length: Column) -> Column:
        total = state["total"] + length
        is_full = F.size(state["open"]) == PIECE
        return F.struct(
            F.when(is_full, F.array_append(state["full"], state["open"])).otherwise(state["full"]).alias("full"),
            F.when(is_full, F.array(total)).otherwise(F.array_append(state["open"], total)).alias("open"),
            total.alias("total"))

    return F.aggregate(lengths, start, add, lambda s: F.concat(F.flatten(s["full"]), s["open"]))


def matches(text: Column, pattern: str) -> Column:
    """Matches of a regular expression in order: ``start`` and ``end`` in
    characters, ``value``, and ``before``, the text since the match before."""
    marked = F.regexp_replace(text, F.lit(f"({pattern})"), F.lit(f"{OPEN}$1{CLOSE}"))
    parts = F.filter(F.split(marked, CLOSE, -1), lambda part: part.contains(OPEN))

    def spans(parts: Column) -> Column:
        # Each part has one mark beside its own characters.
        ends = _running_totals(F.transform(parts, lambda part: (F.char_length(part) - 1).cast("long")))
        return F.zip_with(parts, ends, lambda part, end: F.struct(
            (end - F.char_length(F.substring_index(part, OPEN, -1))).alias("start"), end.alias("end"),
            F.substring_index(part, OPEN, -1).alias("value"), F.substring_index(part, OPEN, 1).alias("before")))

    # As the argument of a lambda function, the parts are computed once.
    return F.flatten(F.transform(F.array(parts), spans))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """What a format cannot say of a match."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _plain(text: Column) -> Column:
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), OPEN + CLOSE + DOT, NO_MARK * 3)


def _spans_of_kind(text: Column, place: int) -> Column:
    kind = KINDS[place]
    if kind == "email":
        text = F.when(text.contains("@"), F.regexp_replace(text, rf"\.(?={_HOST})", DOT)).otherwise("")
    valid = F.filter(matches(text, FORMATS[kind]), lambda m: _holds(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end")))


def formatted_spans(text: Column) -> Column:
    """Spans found by their format, as ``start``, ``place`` of the kind in
    ``KINDS`` and ``end``, in this order."""
    return F.array_sort(F.concat(*[_spans_of_kind(text, place) for place in range(len(KINDS))]))


def count_of_kind(spans: Column | str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["place"] == KINDS.index(kind))).cast("long")


def _kind_of(value: Column) -> Column:
    """Kind of a whole value by its format, or null."""
    kind = F.lit(None).cast("string")
    for name in reversed(KINDS):
        whole = FORMATS[name].replace(DOT, r"\.")
        kind = F.when(value.rlike(f"^(?:{whole})$") & _holds(name, value), name).otherwise(kind)
    return kind


def _context(before: Column) -> Column:
    """The last words before a value in lower case, with what touches it."""
    return F.lower(F.substring_index(F.translate(before, "\t\n\r", "   "), " ", -CONTEXT_WORDS - 1))


def candidates(text: Column) -> Column:
    """Possible identifiers: ``start``, ``end``, ``value`` and ``context``."""
    def likely(m: Column) -> Column:
        return m["value"].contains("@") | F.length(_digits(m["value"])).between(*CANDIDATE_DIGITS)

    found = F.when(text.contains("@"), matches(text, f"{ADDRESS}|{NUMBER}")).otherwise(matches(text, NUMBER))
    return F.transform(F.filter(found, likely), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        _context(m["before"]).alias("context")))


def score_contexts(seen: DataFrame) -> DataFrame:
    """Credibility of contexts from the values seen in them.

    ``seen``: ``context``, ``value`` and ``kind`` (null if no format knows the
    value); repeated rows count once. Returns ``context``, ``kind`` and
    ``credible`` (0 to 1) for contexts with enough different seeds.

    A context is as credible as its values are on average, with one unknown
    value added. A seed is certain. Another value is as credible as the *other*
    contexts it stands in make it, so no context can confirm itself.
    """
    seen = materialize(seen.groupBy("context", "value").agg(F.max("kind").alias("kind")), "personal-graph")
    seeds = seen.where("kind is not null")
    enough = seeds.groupBy("kind").agg((F.count_distinct("value") * LEAST_SHARE).alias("least"))
    used = (seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds")).join(F.broadcast(enough), "kind")
            .where((F.col("seeds") >= LEAST_SEEDS) & (F.col("seeds") >= F.col("least"))).select("context", "kind"))
    used = materialize(used, "personal-contexts")  # bounded by LEAST_SHARE
    edges = materialize(seen.withColumnRenamed("kind", "known").join(F.broadcast(used), "context"), "personal-edges")
    scores = used.withColumn("credible", F.lit(0.0))
    others = Window.partitionBy("value", "kind")  # at most one row for every used context
    for _ in range(ROUNDS):
        # log of the chance that a context is wrong about its values
        doubt = F.log1p(-F.least("credible", F.lit(0.99)))
        belief = (F.when(F.col("known") == F.col("kind"), 1.0).when(F.col("known").isNotNull(), 0.0)
                  .otherwise(1 - F.exp(F.sum(doubt).over(others) - doubt)))
        scores = materialize(
            edges.join(F.broadcast(scores), ["context", "kind"]).withColumn("belief", belief)
            .groupBy("context", "kind").agg((F.sum("belief") / (F.count("*") + 1)).alias("credible")), "personal-scores")
    return scores


def learn_contexts(docs: DataFrame) -> dict[str, list[str]]:
    """Credible contexts of every kind. Their number does not grow with the
    data, see ``LEAST_SHARE``."""
    seen = docs.select(F.explode(candidates(_plain(F.col("text")))).alias("c")).where(F.col("c.context").rlike(r"\p{L}"))
    scores = score_contexts(seen.select("c.context", "c.value", _kind_of(F.col("c.value")).alias("kind")))
    learnt: dict[str, list[str]] = {kind: [] for kind in KINDS}
    for context, kind in scores.where(F.col("credible") >= CREDIBLE).select("context", "kind").orderBy("context").collect():
        learnt[kind].append(context)
    return learnt


def find_personal_data(docs: DataFrame, contexts: dict[str, list[str]]) -> DataFrame:
    """``docs`` as structs ``row``, with the spans ``formatted`` and ``learnt``.

    Spans have ``start``, ``place`` of their kind in ``KINDS``, and ``end``
    (exclusive), in characters. Learnt spans overlap no formatted one. A null
    text has no spans; repeated rows are searched each by itself.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _plain(F.col("text")).alias("text"))
    found = rows.select("row", "text", formatted_spans(F.col("text")).alias("formatted"))
    known = [(place, contexts[kind]) for place, kind in enumerate(KINDS) if contexts.get(kind)]
    if not known:
        return found.select("row", "formatted", F.filter("formatted", lambda s: F.lit(False)).alias("learnt"))

    def place_of(context: Column) -> Column:
        return F.coalesce(*[F.when(context.isin(own), place) for place, own in known])

    hits = F.filter(F.transform(candidates(F.col("text")), lambda c: F.struct(
        c["start"].alias("start"), place_of(c["context"]).alias("place"), c["end"].alias("end"))),
        lambda c: c["place"].isNotNull())
    return found.withColumn("hits", hits).select("row", "formatted", F.filter("hits", lambda h: ~F.exists(
        "formatted", lambda s: (s["start"] < h["end"]) & (h["start"] < s["end"]))).alias("learnt"))


def listed(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["place"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column | str, spans: Column | str) -> Column:
    """``text`` with every span replaced by its kind in angle brackets. Spans
    are sorted by start; of overlapping ones the first counts."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(spans, start, lambda s, span: F.when(span["start"] >= s["at"], F.struct(
        F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int")),
                 names[span["place"]]).alias("done"), span["end"].alias("at"))).otherwise(s),
        lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))


def personal_data_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every stored document, with contexts learnt from all of them."""
    docs = read_documents(spark, source_dir)
    found = find_personal_data(docs, learn_contexts(docs))
    return found.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        *[count_of_kind("formatted", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed("formatted"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("formatted", "learnt"))).alias("spans"))
