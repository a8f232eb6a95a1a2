"""Quality rules: plain limits on text statistics, then robust outliers within each group.

The statistics of a group (language and source) are summed up by a minimum-covariance-
determinant estimate: the mean and covariance of the three quarters of its documents that lie
closest together. Documents far from it by Mahalanobis distance are rejected, so a group's own
junk can't stretch the yardstick. Everything runs as DataFrame expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.llm.ordering import let
from insightframe.session import materialize

WINDOW = 8  # words in a window that counts as repeated
SPACE = r"[ \t-\r]+"
#: Transformed statistics and the spread below which a difference says nothing about quality.
FEATURES = {"log_word_length": 0.03, "root_symbol_share": 0.03, "dup_line_share": 0.15, "repeat_share": 0.08}
CORE = 0.75  # share of a group's documents that the estimate rests on
CORE_FACTOR = 1.485  # makes the covariance of that core consistent for four normal variables
CUTOFF = 28.5  # squared distance that one in 100,000 of four normal variables exceeds
STEPS = 3
LANGUAGE_WEIGHT = 50  # documents that the estimate of the whole language counts for beside a group's own
NOISE_WORDS = 50  # the squared distance of a text of this many words counts half: its noise shrinks with the words


def text_statistics(text: Column) -> Column:
    """Struct of word and line statistics of a whole text; all are 0 for NULL.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words`` (words inside 8-word
    windows that occur twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    count = lambda value: value.cast("long")
    return let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            count(F.size(x.words)).alias("n_words"),
            count(F.length(F.array_join(x.words, ""))).alias("word_chars"),
            count(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
            count(F.size(x.lines)).alias("n_lines"),
            count(F.size(x.lines) - F.size(F.array_distinct(x.lines))).alias("n_dup_lines"),
            count(_repeated_words(x.words)).alias("n_repeat_words"),
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Sorting window digests brings equal ones together; sorting their places back tells how
    many words the repeated windows cover."""

    def covered(places: Column) -> Column:
        gain = lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, gain), F.lit(0), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        digest = lambda i: F.get(windows, i)["digest"]
        twin = lambda x, i: F.coalesce(digest(i - 1) == x.digest, F.lit(False)) | F.coalesce(digest(i + 1) == x.digest, F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, twin), lambda x: x.place))

    def count(digests: Column) -> Column:
        placed = F.transform(digests, lambda digest, i: F.struct(digest.alias("digest"), i.alias("place")))
        several = F.size(F.array_distinct(digests)) < F.size(digests)
        return F.when(several, let(let(F.sort_array(placed), repeated), covered)).otherwise(0)

    windows = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    digests = F.transform(windows, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, let(digests, count)).otherwise(0)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row a row of ``docs``: the id, its text statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows. ``kept`` is
    false for those and for outliers of their group; texts that fail don't enter its estimate. NULL
    is a group value of its own. Every group's estimate is blended with that of its language,
    which counts as much as ``LANGUAGE_WEIGHT`` documents, so the fewer documents a group has, the
    more it is judged by its language. NULL and empty texts fail. Other columns are not read.
    """
    stats = materialize(_statistics(docs, F.col(id_column), text_column, group), "text_statistics")
    return _verdicts(stats, yardsticks(stats)).select(
        F.col("row").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def _statistics(docs: DataFrame, row: Column, text_column: str, group: tuple[str, str]) -> DataFrame:
    """``row``, the keys of the row's group and language, its text statistics and ``base_failed``."""
    language, source = map(F.col, group)
    keys = [F.to_json(F.struct(language.alias("lang"), source.alias("source"))).alias("group"), F.to_json(F.struct(language.alias("all_of"))).alias("language")]
    stats = docs.select(row.alias("row"), *keys, text_statistics(F.col(text_column)).alias("stats")).select("row", "group", "language", "stats.*")
    return stats.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def yardsticks(stats: DataFrame) -> DataFrame:
    """Each group's mean and covariance, blended with those of its language over all sources: a row a group."""
    sound = stats.where(~F.col("base_failed")).withColumns(_features())
    sizes = sound.groupBy("group", "language").agg(F.count("*").alias("size"))
    estimate = core_estimate(sound.select(F.explode(F.array("group", "language")).alias("group"), *FEATURES))
    numbers = [name for name in estimate.columns if name != "group"]
    of = lambda key, name: estimate.select(F.col("group").alias(key), F.struct(*numbers).alias(name))
    blended = sizes.join(of("group", "own"), "group").join(of("language", "whole"), "language")
    share = F.col("size") / (F.col("size") + LANGUAGE_WEIGHT)
    return materialize(blended.select("group", *((share * F.col(f"own.{x}") + (1 - share) * F.col(f"whole.{x}")).alias(x) for x in numbers)), "yardsticks")


def _verdicts(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds ``kept``. Only the few rows of ``estimate`` have to travel, however long the texts in ``row`` are.

    Failed texts count as infinitely far, in one comparison with the others: a condition of their own
    would be moved to the scan, where a filter takes the statistics of every text anew for each use."""
    distance = _distance() * F.col("n_words") / (F.col("n_words") + NOISE_WORDS)
    failed = F.when(F.col("base_failed"), float("inf")).otherwise(0.0)
    kept = F.greatest(failed, F.coalesce(distance, F.lit(0.0))) <= CUTOFF
    return stats.withColumns(_features()).join(estimate, "group", "left").withColumn("kept", kept)


def _features() -> dict[str, Column]:
    """Rounded, so that exact quantiles of a group of any size keep few distinct values."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    values = {
        "log_word_length": F.log1p(share("word_chars", "n_words")),
        "root_symbol_share": F.sqrt(share("n_symbols", "word_chars")),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }
    return {name: F.round(value, 3) for name, value in values.items()}


def core_estimate(vectors: DataFrame) -> DataFrame:
    """Mean and covariance of each group's tightest core: a row for each ``group``.

    Starts from medians and quartiles. Each step takes the core share closest to the estimate
    and estimates anew from it, which can only shrink the determinant.
    """
    quartiles = [F.percentile(name, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(name) for name in FEATURES]
    start = vectors.groupBy("group").agg(*quartiles)
    spread = {_cov(a, a): F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) for a in FEATURES}
    zero = {_cov(a, b): F.lit(0.0) for a, b in _pairs() if a != b}
    estimate = start.select("group", *(F.col(a)[1].alias(f"mean_{a}") for a in FEATURES), *(x.alias(n) for n, x in (spread | zero).items()))
    for _ in range(STEPS):
        estimate = materialize(estimate, "core_estimate")
        near = vectors.join(estimate, "group").select("group", *FEATURES, F.round(F.log(_distance() + 1e-6), 2).alias("near"))
        limits = materialize(near.groupBy("group").agg(F.percentile("near", F.lit(CORE)).alias("limit")), "core_limit")
        core = near.join(limits, "group").where("near <= limit")
        means = [F.avg(a).alias(f"mean_{a}") for a in FEATURES]
        estimate = core.groupBy("group").agg(*means, *((F.covar_pop(a, b) * CORE_FACTOR).alias(_cov(a, b)) for a, b in _pairs()))
    return materialize(estimate, "core_estimate")


def _pairs() -> list[tuple[str, str]]:
    names = list(FEATURES)
    return [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]


def _cov(a: str, b: str) -> str:
    return f"cov_{a}_{b}"


def _distance() -> Column:
    """Squared Mahalanobis distance of the features from the joined estimate.

    Solves by the covariance's triangular factor, with the noise floors added to its diagonal,
    so it exists even where a statistic never varies.
    """
    names = list(FEATURES)

    def factor(known: Column, row: int) -> Column:
        """Appends row ``row`` of the factor and its solved component to ``known``."""
        at = lambda i, j: known[i * (i + 1) // 2 + j]
        cells: list[Column] = []
        for j in range(row):
            dot = sum((cells[k] * at(j, k) for k in range(j)), F.lit(0.0))
            cells.append((F.col(_cov(names[row], names[j])) - dot) / at(j, j))
        diagonal = F.col(_cov(names[row], names[row])) + FEATURES[names[row]] ** 2
        cells.append(F.sqrt(diagonal - sum((c * c for c in cells), F.lit(0.0))))
        return F.concat(known, F.array(*cells))

    def solve(triangle: Column) -> Column:
        solved: list[Column] = []
        for i, name in enumerate(names):
            rest = F.col(name) - F.col(f"mean_{name}") - sum((triangle[i * (i + 1) // 2 + j] * solved[j] for j in range(i)), F.lit(0.0))
            solved.append(rest / triangle[i * (i + 1) // 2 + i])
        return sum((x * x for x in solved), F.lit(0.0))

    triangle: Column = F.array(F.sqrt(F.col(_cov(names[0], names[0])) + FEATURES[names[0]] ** 2))
    chain = lambda known, row: let(known, solve) if row == len(names) else let(known, lambda x: chain(factor(x, row), row + 1))
    return chain(triangle, 1)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass :func:`judge`, with all their columns.

    Each row is judged where it is read, by statistics taken anew: that costs less than to shuffle
    whole texts to their verdicts, and neither repeated nor missing ids matter."""
    group = ("lang", "source")
    stats = materialize(_statistics(docs, F.lit(None), "text", group).drop("row"), "text_statistics")
    judged = _verdicts(_statistics(docs, F.struct(*docs.columns), "text", group), yardsticks(stats))
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
