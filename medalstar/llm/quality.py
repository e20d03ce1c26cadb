"""Quality rules whose cutoffs keep false rejections within a stated risk.

Each rule rejects documents whose score lies above a cutoff.  Labelled documents decide
the cutoffs, apart for each stratum (here: language).  The cutoffs of all rules tighten
together, in fixed steps.  A step may be used only if an exact binomial test shows that its
rules together reject at most a ``risk`` share of good documents.  Steps are tested from the
mildest to the strictest up to the first that fails, which needs no correction; the level is
divided by the number of strata, so with probability ``1 - level`` no stratum exceeds the
risk.  Of the steps so proven, the one that rejects most bad documents is taken.  A stratum
needs ``log(level / strata) / log(1 - risk)`` good labels to prove any step, 437 for four
strata; with fewer, only the base rules judge it.

Everything is built-in column functions: texts are never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalstar.session import checkpoint_root

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
RISK = 0.01
LEVEL = 0.05

_SPACE = "[ \\t-\\r]+"
_HAS_WORD = "[^ \\t-\\r]"

# Scores with their cutoffs from strict to mild: characters that are markup, lines that
# repeat an earlier one, words in repeated passages, characters per word.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / word_chars", [0.0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5]),
    "repeated_lines": ("n_dup_lines / n_lines", [k / 20 for k in range(2, 20)]),
    "repeated_words": ("n_repeat_words / n_words", [k / 50 for k in range(2, 15)]),
    "long_words": ("word_chars / n_words", [k / 4 for k in range(22, 60)]),
}
STEPS = max(len(cutoffs) for _, cutoffs in RULES.values())


def _let(value: Column, use) -> Column:
    """Apply ``use`` to a value computed once, also where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words stand in runs of ``width`` words that an array holds twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.xxhash64(F.slice(h, i, width))))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        twice = _let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: F.coalesce(F.get(p, i - 1)["run"] == x["run"], F.lit(False))
                | F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
            lambda sum_, at: F.struct((sum_["words"] + F.least(F.lit(width), at - sum_["last"])).alias("words"), at.alias("last")),
            lambda sum_: sum_["words"],
        )

    some = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > width, some).otherwise(0)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of each text: ``(doc_id, version, stratum, n_words, ..., base_failed)``.

    ``version`` is a hash of the text, to tell rows with one ``doc_id`` apart.  A null text
    has no words; a null stratum is one of its own.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_HAS_WORD))
    split = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("unlike"))).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "version",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.col("lines.all").cast("long").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.unlike")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, state["sum"]), F.least(term, state["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(first.alias("term"), first.alias("sum")), add, lambda s: F.exp(s["sum"]))


def joint_cutoffs(rule: str) -> list[float]:
    """A rule's cutoff in each step, from strict to mild: its own list spread evenly over all steps."""
    cutoffs = RULES[rule][1]
    return [cutoffs[step * (len(cutoffs) - 1) // (STEPS - 1)] for step in range(STEPS)]


def fit_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """``(stratum, rule, cutoff)`` from ``labels (doc_id, quality)``, where quality 1 is good.

    ``risk`` holds for all rules together.  Among proven steps that reject equally many bad
    documents, the one with the fewest false rejections is taken, then the strictest.  A
    stratum without a proven step, for want of labels too, has no rows.  Null labels are
    left out, and of several labels of one document the lowest counts.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))

    def above(rule: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, joint_cutoffs(rule))), lambda cutoff: F.expr(RULES[rule][0]) > cutoff))

    counts = (
        measures.where("NOT base_failed").join(labelled, "doc_id")
        .select("stratum", "good", F.greatest(*map(above, RULES)).alias("above"))
        .groupBy("stratum", "above")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .groupBy("stratum")
        .agg(F.sum("good").alias("n"), F.collect_list(F.struct("above", "good", "bad")).alias("counts"))
    )
    strata = measures.agg(F.count_distinct("stratum").alias("strata"))
    tried = counts.crossJoin(strata).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))))

    def rejected(kind: str) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(c["above"] > F.col("step"), c[kind]).otherwise(0))

    tried = tried.withColumns({"wrong": rejected("good"), "right": rejected("bad")})
    proven = F.when(F.col("wrong") < risk * F.col("n"), binomial_cdf(F.col("wrong"), F.col("n"), risk) <= level / F.col("strata"))
    steps = tried.where(proven).groupBy("stratum").agg(F.min(F.struct(-F.col("right"), "wrong", "step"))["step"].alias("step"))
    chosen = [F.struct(F.lit(rule).alias("rule"), F.array(*map(F.lit, joint_cutoffs(rule)))[F.col("step")].alias("cutoff")) for rule in RULES]
    return steps.select("stratum", F.explode(F.array(*chosen)).alias("_")).select("stratum", "_.rule", "_.cutoff")


def judge(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to measured documents."""
    chosen = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.filter(
        F.array(*[F.when(F.expr(score) > F.col("cutoffs")[rule], F.lit(rule)) for rule, (score, _) in RULES.items()]), lambda r: r.isNotNull()
    )
    judged = measures.join(chosen, "stratum", "left").withColumn("failed_rules", F.when(~F.col("base_failed"), failed).otherwise(F.array().cast("array<string>")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs")


def assess(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """Measure and judge every row of ``docs (doc_id, text, <stratum>)`` with cutoffs fitted on ``labels``."""
    checkpoint_root(docs.sparkSession)
    measures = measure(docs, stratum).checkpoint()
    return judge(measures, fit_cutoffs(measures, labels, risk, level))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    kept = assess(docs, labels, stratum, risk, level).where("kept").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_version"]), "left_semi")
