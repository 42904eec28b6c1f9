"""Rule-based quality filter: a table of thresholds compiled into one projection.

Base measures are counted exactly; the rules are limits on ratios of those measures. Nothing is
shuffled: each document is judged on its own, whole text, by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import SPACE, read, words_of

#: Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that it for on with as are was be by this from at an or not "
    "der die das und von mit den dem ist nicht ein eine zu im auf für sich als auch "
    "le la les de des du et en un une que qui dans pour pas sur au est par avec "
    "el los las y del se por con para su lo más como"
).split()
#: Consecutive words whose repetition inside a text counts as repeated.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Limit:
    """A ratio of two measures and the range in which a good text's ratio lies (bounds included)."""

    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None


#: Length, symbol, stop-word and line ratios of running prose in the languages above.
PROSE_LIMITS = (
    Limit("word_length", "word_chars", "n_words", 2.0, 14.0),
    Limit("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Limit("marks_per_word", "n_marks", "n_words", high=0.1),
    Limit("stop_words", "n_stop_words", "n_words", low=0.02),
    Limit("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _window_hash(hashes: str) -> Column:
    """For each place of an array, one hash of ``REPEAT_WINDOW`` hashes from there on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(
        h, *[F.get(F.col(hashes), i + k) for k in range(1, REPEAT_WINDOW)]))


def measured(frame: DataFrame, text_col: str = "text") -> DataFrame:
    """``frame`` with the base measures of each text; columns of the same names are replaced.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``), n_marks (``!`` and ``?``),
    n_stop_words, n_lines (lines with a word), n_dup_lines (such lines equal to an earlier one) and
    n_repeat_words (words inside 8-word windows that occur at least twice in the text). All are 0 for
    NULL and empty texts.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_marks", "n_stop_words", "n_lines", "n_dup_lines",
             "n_repeat_words"]
    # Input columns travel under numbers, so that none can clash with a helper column.
    numbered = frame.select(*[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(frame.columns)], F.col(text_col).alias("_text"))
    text = F.coalesce(F.col("_text"), F.lit(""))
    split = numbered.withColumns({
        "_words": words_of(F.col("_text")),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}")),
    })
    # A window's hash stands for its words; windows of one text only are compared with each other.
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).withColumn(
        "_windows", F.slice(_window_hash("_hashes"), 1, F.greatest(F.size("_words") - (REPEAT_WINDOW - 1), F.lit(0))))
    # Texts without a repeated window, nearly all, are done here; the others sort their windows to find the places.
    ordered = hashed.withColumn("_ordered", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    places = ordered.withColumn("_places", F.sort_array(F.transform(
        F.filter("_ordered", lambda w, k: (F.get(F.col("_ordered"), k - 1)["h"] == w["h"])
                 | (F.get(F.col("_ordered"), k + 1)["h"] == w["h"])), lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("_places", lambda p, k: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(F.col("_places"), k + 1) - p, F.lit(REPEAT_WINDOW)))),
        F.lit(0).cast("long"), lambda a, b: a + b)

    solid = text
    for character in " \t\n\x0b\x0c\r":
        solid = F.replace(solid, F.lit(character), F.lit(""))

    def characters(kinds: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kinds}]+", ""))

    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(solid),
        "n_symbols": characters("#*$%&|<>"),
        "n_marks": characters("!?"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    kept = [F.col(f"`{i}`").alias(c) for i, c in enumerate(frame.columns) if c not in names]
    return places.select(*kept, *[measures[c].cast("long").alias(c) for c in names])


def within(limits: tuple[Limit, ...]) -> Column:
    """The table of limits as one boolean expression over the measures; a ratio over 0 breaks no limit."""
    good = F.lit(True)
    for rule in limits:
        part, whole = F.col(rule.part), F.col(rule.whole)
        if rule.low is not None:
            good &= part >= whole * rule.low
        if rule.high is not None:
            good &= part <= whole * rule.high
    return good


def judged(frame: DataFrame, text_col: str = "text", limits: tuple[Limit, ...] = PROSE_LIMITS) -> DataFrame:
    """``frame`` with its measures, ``base_failed`` and ``kept``.

    base_failed: under 20 words, or over 30% of the words repeated in windows; NULL and empty texts fail.
    kept: not failed and inside every limit. Repeated rows are judged alike; an empty table stays empty.
    """
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return measured(frame, text_col).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & within(limits))


def run_judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the prose rules for every document."""
    return judged(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text passes the prose rules, with their own columns."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    # A sample of everything: the optimizer moves no filter past it. Down at the scan, the verdict's filter would split
    # a text anew for each use of each of its words.
    return judged(row).select("row", "kept").sample(1.0).where("kept").select("row.*")
