"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. The whole part of ``target / size``
are certain copies of each of its documents; the words still open are sampled.
Longer documents have better odds of inclusion: the odds grow by the same factor
with every doubling of length, and are scaled so that the expected words meet the
target. Documents are ranked by the odds of a fixed random draw divided by their
odds of inclusion, and the lowest ranks are taken until the words are reached, so
the sample has a fixed size instead of one that scatters like coin flips.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalwise.llm.storage import materialize, read_documents, small_table

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_COPIES = 2.0
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
# Odds of inclusion of a document over those of one half as long.
ODDS_PER_DOUBLING = 1.25
# Ranks are whole numbers of RANK_BITS bits, searched LEVEL_BITS at a time.
RANK_BITS, LEVEL_BITS = 52, 13
PLAN_SCHEMA = ("plan_source string, plan_doublings int, source_size long, target double, whole long, "
               "chance double, cut long")


@dataclass
class SourcePlan:
    """What the mix takes of one source: ``whole`` copies of every document
    and one more of those ranked up to ``cut``. ``words`` and ``chances`` (of
    inclusion) are kept per length, counted in doublings."""
    source: str | None
    words: dict[int, int]
    target: float = 0.0
    whole: int = 0
    chances: dict[int, float] = field(default_factory=dict)
    cut: int = -1

    @property
    def size(self) -> int:
        return sum(self.words.values())

    @property
    def open_words(self) -> float:
        return self.target - self.whole * self.size

    def rows(self) -> list[tuple]:
        return [(self.source, d, self.size, self.target, self.whole, self.chances.get(d, 0.0), self.cut)
                for d in self.words]


def inclusion_chances(words: dict[int, int], open_words: float) -> dict[int, float]:
    """Chance per length, such that ``open_words`` of all words are expected."""
    def chances(log_odds: float) -> dict[int, float]:
        return {d: 1 / (1 + math.exp(-log_odds - d * math.log(ODDS_PER_DOUBLING))) for d in words}

    low, high = -60.0, 60.0
    for _ in range(100):
        middle = (low + high) / 2
        expected = sum(words[d] * chance for d, chance in chances(middle).items())
        low, high = (middle, high) if expected < open_words else (low, middle)
    return chances(high)


def share_out(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Split ``budget`` by weight with at most ``most`` times its size for each
    source; what a full source cannot take is shared again among the others."""
    targets = [0.0] * len(sizes)
    free = {i for i, s in enumerate(sizes) if s > 0}
    left = budget
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _sized(docs: DataFrame) -> list[F.Column]:
    """``source``, ``size`` in words, its ``doublings``, and the ``key`` that only
    repeats of a row share."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return [F.col("source").cast("string").alias("source"), size.alias("size"),
            F.floor(F.log2(size + 1)).cast("int").alias("doublings"), F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(F.lit(SEED), *[F.col(f"`{c}`") for c in docs.columns]).alias("key")]


def _draw(repeat: F.Column) -> F.Column:
    """The fixed random number in (0, 1) of a row and, if it repeats, of each
    repeat by its number from 1."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "key", repeat.cast("long")), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def _rank(draw: F.Column, chance: F.Column) -> F.Column:
    """Odds of the draw over odds of inclusion, x, as the whole number
    ``2 ** RANK_BITS * x / (1 + x)``."""
    for_, against = draw * (1 - chance), (1 - draw) * chance
    return F.floor(for_ / (for_ + against) * F.lit(float(1 << RANK_BITS)))


def _planned(spark: SparkSession, rows: DataFrame, plans: list[SourcePlan]) -> DataFrame:
    """Rows with the plan of their source and length. Plans are a few dozen short
    rows per source."""
    table = small_table(spark, [row for p in plans for row in p.rows()], PLAN_SCHEMA)
    return rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["plan_source"])
                     & (rows["doublings"] == table["plan_doublings"]))


def _find_cuts(spark: SparkSession, rows: DataFrame, plans: list[SourcePlan]) -> None:
    """Set each plan's ``cut`` so that the words ranked up to it come nearest
    to what the whole copies leave open.

    Each pass sums words per source and slice of the rank range and descends
    into the slice where the target is crossed; only one row per source
    returns to the driver and no source is ever sorted in one task.
    """
    open_ = {p.source: (0, p.open_words, p) for p in plans if p.chances}
    for shift in range(RANK_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        if not open_:
            return
        state = small_table(
            spark, [(s, d, prefix, left, chance) for s, (prefix, left, p) in open_.items() for d, chance in p.chances.items()],
            "in_source string, in_doublings int, prefix long, left double, chance double")
        within = rows.join(F.broadcast(state), rows["source"].eqNullSafe(state["in_source"])
                           & (rows["doublings"] == state["in_doublings"]))
        cells = (within.withColumn("cell", F.shiftright(_rank(F.col("draw"), F.col("chance")), shift))
                 .where(F.shiftright("cell", LEVEL_BITS) == F.col("prefix"))
                 .groupBy("source", "left", "cell")
                 .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        crossing = (cells.withColumn("before", up_to - F.col("words"))
                    .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left")))
                    .select("source", "cell", "words", "docs", "before").collect())
        found = {c["source"]: c for c in crossing}
        for source, (_, left, plan) in list(open_.items()):
            cell = found.get(source)
            if cell is None:  # rounding left nothing to cross: all of the slice belongs to the mix
                plan.cut = ((open_[source][0] + 1) << (shift + LEVEL_BITS)) - 1
            elif cell["docs"] == 1 or shift == 0:
                nearer = left - cell["before"] >= cell["words"] / 2
                plan.cut = ((cell["cell"] + nearer) << shift) - 1
            else:
                open_[source] = (cell["cell"], left - cell["before"], plan)
                continue
            del open_[source]


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
             max_copies: float = MAX_COPIES) -> tuple[list[SourcePlan], DataFrame]:
    """Targets and cuts of all sources, in order of their names by code point
    with the null source last, and the keys of repeated rows with their number
    of ``repeats``. ``weights`` repeat along the sources. The list of sources is
    held by the driver; documents are not."""
    spark = docs.sparkSession
    alike = materialize(docs.select(*_sized(docs)).groupBy("source", "size", "doublings", "doc_id", "key")
                        .agg(F.count(F.lit(1)).alias("repeats")), "sizes")
    words: dict[str | None, dict[int, int]] = {}
    for source, doublings, size in alike.groupBy("source", "doublings").agg(
            F.sum(F.col("size") * F.col("repeats"))).collect():
        words.setdefault(source, {})[doublings] = size
    plans = [SourcePlan(s, words[s]) for s in sorted(words, key=lambda s: (s is None, s or ""))]
    targets = share_out([p.size for p in plans], [weights[i % len(weights)] for i in range(len(plans))],
                        budget_share * sum(p.size for p in plans), max_copies)
    for plan, plan.target in zip(plans, targets):
        plan.whole = math.floor(plan.target / plan.size) if plan.size else 0
        if plan.open_words > 0:
            plan.chances = inclusion_chances(plan.words, plan.open_words)
    numbered = alike.withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
    _find_cuts(spark, numbered.withColumn("draw", _draw(F.col("repeat"))), plans)
    return plans, alike.where("repeats > 1").select("doc_id", "key", "repeats")


def with_copies(docs: DataFrame, plans: list[SourcePlan], repeated: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and the
    input row as struct ``row``, for every row.

    Repeats of a row are alike, so each group is reduced to one row before the
    shuffle and written out again, every repeat with a draw of its own.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, *_sized(docs)).withColumn("repeat", F.lit(1).cast("long"))
    if not repeated.isEmpty():
        keys = repeated.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "repeats")
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
        groups = (rows.join(keys, same, "left_semi").groupBy("source", "size", "doublings", "doc_id", "key")
                  .agg(F.first("row").alias("row")).join(keys, same))
        rows = rows.join(keys, same, "left_anti").unionByName(groups.select(
            "row", "source", "size", "doublings", "doc_id", "key",
            F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("repeat")))
    planned = _planned(docs.sparkSession, rows.withColumn("draw", _draw(F.col("repeat"))), plans)
    extra = (F.col("chance") > 0) & (_rank(F.col("draw"), F.col("chance")) <= F.col("cut"))
    return planned.select("row", "doc_id", "size", "source_size", "target",
                          (F.col("whole") + extra.cast("long")).alias("copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Words taken of every document.

    One row per input row: ``doc_id``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` of its source and ``taken`` (words, repeats
    counted). Empty texts take nothing, repeated rows are drawn one by one, and an
    empty table gives an empty result. Runs over the same rows agree.
    """
    return with_copies(docs, *plan_mix(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row as often as the mix takes it, same columns."""
    return (with_copies(docs, *plan_mix(docs)).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("row.*"))


def mix_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words the mix takes of every row of the ``documents`` table."""
    return mix_report(read_documents(spark, source_dir))
