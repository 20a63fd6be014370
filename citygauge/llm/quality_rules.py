"""Quality rules: fixed rules on word statistics, then robust multivariate outliers.

Documents that pass the fixed rules are compared with their own language and
source. The minimum covariance determinant finds the centre and spread of the
most concentrated three quarters of each group, untouched by its junk, and
documents too far from it, by Mahalanobis distance, are rejected.

Everything is DataFrame expressions and aggregates: a group of any size is
reduced to counts and moments before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .support import leave_out, stage, with_row_key

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3

GROUP = ["lang", "source"]
STATISTICS = ["word_length", "symbols", "duplicate_lines", "repetition"]


def word_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of anything but ASCII white space; a null text has none.
    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts words inside windows of eight words that occur more
    than once in the text.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    split = docs.select(*others, whole.alias("whole text"), F.array_remove(F.split(whole, BLANKS), "").alias("all words"),
                        lines.alias("all lines"))
    names = [F.col(f"`{c}`") for c in docs.columns if c != text]
    starts = F.slice("all words", F.lit(1), F.greatest(F.size("all words") - REPEAT_WINDOW + 1, F.lit(0)))
    windows = F.transform(starts, lambda _, at: F.xxhash64(F.slice("all words", at + 1, F.lit(REPEAT_WINDOW))))
    counted = split.select(
        *names, F.size("all words").cast("long").alias("n_words"),
        F.char_length(F.array_join("all words", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("all lines") - F.size(F.array_distinct("all lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Only texts that repeat a window are looked at further.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    kept = [*names, *(F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines"))]
    found = counted.select(*kept, F.when(repeats, placed).otherwise(F.array()).alias("placed"))
    twice = F.filter("placed", lambda p, at: p["window"].eqNullSafe(F.get("placed", at - 1)["window"])
                     | p["window"].eqNullSafe(F.get("placed", at + 1)["window"]))
    found = found.select(*kept, F.sort_array(F.transform(twice, lambda p: p["at"])).alias("repeated"))
    covered = F.transform("repeated", lambda at, n: F.least(
        F.coalesce(F.get("repeated", n + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return found.select(*kept, F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))


# Share of a group that the determinant is minimised over, and the factor that
# makes its covariance consistent for normal data in four dimensions.
CORE = 0.75
CONSISTENCY = 1.485
# Smallest spread of each statistic that counts as unusual; most clean texts
# have no symbols or repetition at all, which would leave no spread to measure.
FLOORS = [0.25, 0.05, 0.5, 0.1]
# Squared distance beyond which a document is rejected: the 0.99995 quantile of
# the chi-squared distribution with four degrees of freedom.
CUTOFF = 25.0
# Every group also counts this many documents of average moments, so that small
# groups have a spread.
PRIOR_DOCUMENTS = 100
STEPS = 5

_N = len(STATISTICS)
_PAIRS = [(i, j) for i in range(_N) for j in range(i + 1)]


def _vectors(counted: DataFrame) -> DataFrame:
    """``counted`` with its group's key and the transformed statistics x0..x3.

    Rates are smoothed by a fixed number of average words, as those of short
    texts vary most.
    """
    group = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in GROUP])
    counted = counted.withColumn("group", group)
    usual = counted.where(~base_failed()).groupBy("group").agg(
        (F.sum("word_chars") / F.sum("n_words")).alias("usual"))
    n = F.col("n_words")
    return counted.join(usual, "group", "left").withColumns({
        "x0": (F.col("word_chars") + 100 * F.coalesce("usual", F.lit(0.0))) / (n + 100),
        "x1": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100)),
        "x2": F.col("n_dup_lines") / (n / 100 + 1),
        "x3": F.col("n_repeat_words") / (n + 20),
    }).drop("usual")


def _factor(moments: DataFrame) -> DataFrame:
    """(group, start, determinant, m0.., a00..): centre and inverse Cholesky factor from weighted moments.

    ``moments`` has n, s0.. (sums) and p00.. (sums of products) for each group and start.
    """
    everything = Window.partitionBy("start")  # one row for each group, not for each document
    names = [f"s{i}" for i in range(_N)] + [f"p{i}{j}" for i, j in _PAIRS]
    total = F.greatest(F.sum("n").over(everything), F.lit(1))
    mean = moments.select("group", "start", *[
        ((F.col(c) + PRIOR_DOCUMENTS * F.sum(c).over(everything) / total) / (F.col("n") + PRIOR_DOCUMENTS)).alias(c)
        for c in names])
    table = mean.select("group", "start", *[F.col(f"s{i}").alias(f"m{i}") for i in range(_N)], *[
        ((F.col(f"p{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}")) * CONSISTENCY
         + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in _PAIRS])
    for i, j in _PAIRS:  # Cholesky factor l, row by row
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        floor = F.lit((FLOORS[i] / 10) ** 2)
        table = table.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, floor)) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(_N):  # its inverse a
        for j in range(i, -1, -1):
            inverse = F.lit(1.0) if i == j else -sum(
                (F.col(f"l{i}{k}") * F.col(f"a{k}{j}") for k in range(j, i)), F.lit(0.0))
            table = table.withColumn(f"a{i}{j}", inverse / F.col(f"l{i}{i}"))
    determinant = F.lit(1.0)
    for i in range(_N):
        determinant = determinant * F.col(f"l{i}{i}")
    return table.select("group", "start", determinant.alias("determinant"), *[f"m{i}" for i in range(_N)],
                        *[f"a{i}{j}" for i, j in _PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from the centre and factor in the same row."""
    turned = [sum(((F.col(f"x{j}") - F.col(f"m{j}")) * F.col(f"a{i}{j}") for j in range(i + 1)), F.lit(0.0))
              for i in range(_N)]
    return sum((t * t for t in turned), F.lit(0.0))


def _starts(rows: DataFrame) -> DataFrame:
    """Two first guesses for each group: medians with quartile ranges, and means with deviations."""
    middle = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i in range(_N)]
    plain = [f(f"x{i}").alias(f"{n}{i}") for i in range(_N) for n, f in (("mean", F.mean), ("dev", F.stddev_pop))]
    found = rows.groupBy("group").agg(*middle, *plain)
    both = []
    for start in (0, 1):
        columns = []
        for i in range(_N):
            centre = F.col(f"q{i}")[1] if start == 0 else F.col(f"mean{i}")
            spread = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35 if start == 0 else F.col(f"dev{i}")
            columns += [centre.alias(f"m{i}")]
            columns += [(1 / F.greatest(spread, F.lit(FLOORS[i])) if i == j else F.lit(0.0)).alias(f"a{i}{j}")
                        for j in range(i + 1)]
        both.append(found.select("group", F.lit(start).alias("start"), *columns))
    return both[0].unionByName(both[1])


def minimum_covariance(rows: DataFrame) -> DataFrame:
    """(group, m0.., a00..): robust centre and inverse factor of the vectors x0.. of each group.

    Concentration steps from two starts: measure all distances, keep the nearest
    three quarters, take their moments, repeat; the start that ends with the
    smaller determinant wins. Distances are ranked by narrow classes of equal
    ratio, whose moments are summed before anything is shuffled.
    """
    current = stage(_starts(rows), "quality-starts")
    sums = [F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(_N)],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in _PAIRS]]
    for _ in range(STEPS):
        ranked = rows.join(current, "group").withColumn("class", F.floor(16 * F.log2(_distance() + 1e-4)))
        classes = ranked.groupBy("group", "start", "class").agg(*sums)
        nearer = F.coalesce(F.sum("n").over(Window.partitionBy("group", "start").orderBy("class")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        everyone = F.sum("n").over(Window.partitionBy("group", "start"))
        core = classes.withColumn("inside", nearer < CORE * everyone).where("inside")
        moments = core.groupBy("group", "start").agg(*[
            F.sum(c).alias(c) for c in ["n", *[f"s{i}" for i in range(_N)], *[f"p{i}{j}" for i, j in _PAIRS]]])
        current = stage(_factor(moments), "quality-steps")
    best = F.row_number().over(Window.partitionBy("group").orderBy("determinant", "start"))
    return current.withColumn("best", best).where("best = 1").drop("best", "start", "determinant")


def quality_verdicts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, word statistics, base_failed, distance, kept) for every row of ``docs``.

    ``distance`` is the squared Mahalanobis distance from the document's language
    and source; rows that fail the fixed rules have none. Null languages and
    sources form groups of their own. Null, empty and blank texts fail the fixed
    rules; repeated rows each get a row. Other columns are not used.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), *GROUP, F.col(text).alias("text"))
    counted = stage(word_statistics(narrow), "word-statistics")
    rows = stage(_vectors(counted).withColumn("base_failed", base_failed()), "quality-vectors")
    fitted = minimum_covariance(rows.where("not base_failed").select("group", *[f"x{i}" for i in range(_N)]))
    judged = rows.join(fitted, "group", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "distance", (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))
                         .alias("kept"))


def acceptable(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, each judged by its own text, columns unchanged."""
    keyed = with_row_key(docs, "doc_id", "text", *GROUP)
    return leave_out(keyed, quality_verdicts(keyed, doc_id="row key").where("not kept").select("doc_id"))
