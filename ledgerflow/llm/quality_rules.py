"""Quality rules with Spark expressions only: fixed limits, then robust multivariate outliers.

Each document becomes a vector of transformed text statistics.  For every
language and source a minimum-covariance-determinant estimate describes its
ordinary documents: from several starts, the half with the smallest distances
gives a new mean and covariance, and so on, and the estimate with the least
determinant counts.  Documents beyond a Mahalanobis distance from it are rejected.

All per-group work is partial aggregates over one small stored table, so a
source with a third of all documents costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bound, text_key
from ledgerflow.session import stored

WORD_BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Statistic vector.  Each of these varies among ordinary documents, so its spread can be estimated.
VECTOR = {
    "word_length": "ln(word_chars / n_words)",
    "signs": "ln(0.05 + n_signs / n_words)",
    "capitals": "sqrt(n_capitals / word_chars)",
    "variety": "ln(n_distinct / n_words) / ln(n_words)",
    "line_length": "ln(n_words / n_lines)",
}
# Keeps the covariance of documents that are equal in some statistic invertible.
LEAST_VARIANCE = 1e-4
STARTS = 3
CORE_SHARE = 0.5
REFINEMENTS = 3
# Median of the chi-squared distribution with five degrees of freedom.
CHI_SQUARED_MEDIAN = 4.351
MIN_GROUP = 30
MAX_DISTANCE = 10.0


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice, the first occurrence included."""

    def of_windows(windows: Column) -> Column:
        def of_sorted(ordered: Column) -> Column:
            def is_repeated(item: Column, i: Column) -> Column:
                before, after = F.get(ordered, i - 1)["h"], F.get(ordered, i + 1)["h"]
                return F.coalesce(item["h"] == before, F.lit(False)) | F.coalesce(item["h"] == after, F.lit(False))

            starts = F.sort_array(F.transform(F.filter(ordered, is_repeated), lambda item: item["at"]))
            seen = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
            step = lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last"))
            return F.aggregate(starts, seen, step, lambda s: s["n"])

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(ordered, of_sorted))

    last = F.size(words) - 3
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return bound(hashes, of_windows)


def text_statistics(text: Column) -> Column:
    """Struct of counts over a whole text; all zero for NULL."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))

    def of_words(words: Column) -> Column:
        def of_joined(joined: Column) -> Column:
            return F.struct(
                F.length(joined).alias("chars"),
                F.length(F.regexp_replace(joined, SYMBOLS, "")).alias("symbols"),
                F.length(F.regexp_replace(joined, r"\P{Lu}+", "")).alias("capitals"),
                F.length(F.regexp_replace(joined, r"[\p{L}\p{N}]+", "")).alias("signs"),
            )

        return F.struct(
            F.size(words).alias("n"),
            F.size(F.array_distinct(words)).alias("distinct"),
            bound(F.array_join(words, ""), of_joined).alias("joined"),
            _repeated_words(words).alias("repeated"),
        )

    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    return F.struct(bound(words, of_words).alias("words"), counts.alias("lines"))


def statistics_table(docs: DataFrame) -> DataFrame:
    """Stored rows with the ids, languages, sources, digests and counts of all documents."""
    found = docs.select("doc_id", "lang", "source", text_key(F.col("text")).alias("text_key"), text_statistics(F.col("text")).alias("at"))
    counts = {
        "n_words": "at.words.n",
        "word_chars": "at.words.joined.chars",
        "n_symbols": "at.words.joined.symbols",
        "n_capitals": "at.words.joined.capitals",
        "n_signs": "at.words.joined.signs",
        "n_distinct": "at.words.distinct",
        "n_lines": "at.lines.n",
        "n_dup_lines": "at.lines.dup",
        "n_repeat_words": "at.words.repeated",
    }
    found = stored(found, "text-statistics")
    return found.select("doc_id", "lang", "source", "text_key", *[F.col(c).cast("long").alias(name) for name, c in counts.items()])


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the other columns of their row in ``groups``, if any; NULL keys match NULL."""
    own = groups.select(*[F.col(n).alias(f"own_{n}") for n in keys], *[c for c in groups.columns if c not in keys])
    same = reduce(lambda a, b: a & b, (rows[n].eqNullSafe(own[f"own_{n}"]) for n in keys))
    return rows.join(own, same, "left").drop(*[f"own_{n}" for n in keys])


def _factored(moments: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance, as columns, and the logarithm of its determinant."""
    size = len(VECTOR)
    for i in range(size):
        for j in range(i + 1):
            inner = reduce(lambda x, y: x + y, (F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)), F.lit(0.0))
            rest = F.col(f"cov_{i}_{j}") - inner
            factor = F.sqrt(F.greatest(rest, F.lit(LEAST_VARIANCE))) if i == j else rest / F.col(f"f_{j}_{j}")
            moments = moments.withColumn(f"f_{i}_{j}", factor)
    return moments.withColumn("determinant", reduce(lambda x, y: x + y, (F.ln(f"f_{i}_{i}") for i in range(size))))


def _squared_distance() -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(VECTOR):
        inner = reduce(lambda x, y: x + y, (F.col(f"f_{i}_{k}") * z for k, z in enumerate(solved)), F.lit(0.0))
        solved.append((F.col(name) - F.col(f"mean_{i}") - inner) / F.col(f"f_{i}_{i}"))
    return reduce(lambda x, y: x + y, (z * z for z in solved))


def _moments(core: DataFrame, keys: list[str]) -> DataFrame:
    names = list(VECTOR)
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)]
    covariances = [F.covar_pop(a, b).alias(f"cov_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])]
    return core.groupBy(*keys).agg(*means, *covariances)


def _starting_distances(vectors: DataFrame) -> Column:
    """Distances that order a group's documents at each start, from its medians and median deviations.

    One adds up the squared deviations, one takes the greatest, and one looks
    at no statistic: it picks half of the documents by a hash.
    """
    apart = [F.abs((F.col(name) - F.col(f"middle_{i}")) / F.col(f"spread_{i}")) for i, name in enumerate(VECTOR)]
    total = reduce(lambda x, y: x + y, (z * z for z in apart))
    return F.array(total, F.greatest(*apart), F.pmod(F.xxhash64(*VECTOR), F.lit(1 << 20)).cast("double"))


def robust_groups(vectors: DataFrame) -> DataFrame:
    """Mean, covariance factor and scale of the ordinary documents of each group (column peers).

    ``scale`` corrects for the covariance of a half being smaller than that of
    the whole: it makes the median squared distance what it is for normal data.
    """
    middle = lambda value: F.percentile_approx(value, 0.5, 1000)
    medians = vectors.groupBy("peers").agg(*[middle(name).alias(f"middle_{i}") for i, name in enumerate(VECTOR)])
    near = _with_group(vectors, stored(medians, "robust-groups"), ["peers"])
    deviations = [F.sqrt(middle((F.col(name) - F.col(f"middle_{i}")) ** 2) + LEAST_VARIANCE).alias(f"spread_{i}") for i, name in enumerate(VECTOR)]
    near = _with_group(near, stored(near.groupBy("peers").agg(*deviations), "robust-groups"), ["peers"])
    near = near.select("peers", *VECTOR, F.posexplode(_starting_distances(near)).alias("start", "squared"))
    keys = ["peers", "start"]
    for _ in range(REFINEMENTS + 1):
        limits = near.groupBy(*keys).agg(F.percentile_approx("squared", CORE_SHARE, 1000).alias("limit"))
        core = _with_group(near, limits, keys).filter(F.col("squared") <= F.col("limit"))
        groups = stored(_factored(_moments(core, keys)), "robust-groups")
        near = _with_group(near.drop("squared"), groups, keys).select(*keys, *VECTOR, _squared_distance().alias("squared"))
    best = groups.groupBy("peers").agg(F.min_by(F.struct(*groups.columns), F.struct("determinant", "start")).alias("best")).select("best.*")
    best = stored(best, "robust-groups")
    scales = near.join(best.select(*keys), keys, "left_semi").groupBy("peers").agg(
        (F.greatest(middle("squared"), F.lit(CHI_SQUARED_MEDIAN)) / CHI_SQUARED_MEDIAN).alias("scale")
    )
    return stored(_with_group(best, scales, ["peers"]), "robust-groups")


def judged_documents(docs: DataFrame) -> DataFrame:
    """Statistics of each row of ``docs`` with base_failed, distance and kept.

    Texts of fewer than 50 words, or with over half of the words in repeated
    windows, fail the fixed limits.  The others are compared with those of
    their language and source; NULL is a value of its own for both.  Where
    these are fewer than 30, they are compared with all of their language, and
    where that has fewer, with all documents.  A table with fewer than 30
    documents in all shows nothing about what is ordinary: all are kept.
    """
    counted = statistics_table(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    passed = F.when(~F.col("base_failed"), F.lit(True))
    placed = counted.select("*", *[F.when(passed, F.expr(formula)).alias(name) for name, formula in VECTOR.items()])
    # Names of the groups that a document belongs to, from the narrowest to the widest.
    wider = F.array(F.to_json(F.struct("lang", "source")), F.to_json(F.struct(F.col("lang").alias("language"))), F.lit("all"))
    members = placed.filter("not base_failed").select(F.explode(wider).alias("peers"), *VECTOR)
    large = members.groupBy("peers").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_GROUP).select("peers")
    by_source = placed.filter("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    levels = by_source.select("lang", "source", F.posexplode(wider).alias("level", "peers")).join(large, "peers")
    chosen = stored(levels.groupBy("lang", "source").agg(F.min_by("peers", "level").alias("peers")), "quality-groups")
    groups = robust_groups(members.join(chosen.select("peers").distinct(), "peers", "left_semi"))
    judged = _with_group(_with_group(placed, chosen, ["lang", "source"]), groups, ["peers"])
    judged = judged.withColumn("distance", F.when(passed, F.sqrt(_squared_distance() / F.col("scale"))))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return judged.withColumn("kept", kept).select(*counted.columns, *VECTOR, "distance", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (with doc_id, text, lang, source) that pass the rules."""
    keys = ["lang", "source", "text_key"]
    rejected = judged_documents(docs).filter("not kept").select(*[F.col(c).alias(f"own_{c}") for c in keys]).distinct()
    keyed = docs.select(F.struct("*").alias("row"), "lang", "source", text_key(F.col("text")).alias("text_key"))
    same = reduce(lambda a, b: a & b, (keyed[c].eqNullSafe(rejected[f"own_{c}"]) for c in keys))
    return keyed.join(rejected, same, "left_anti").select(*[F.col("row")[name].alias(name) for name in docs.columns])
