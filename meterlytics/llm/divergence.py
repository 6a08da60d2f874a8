"""Quality rules for documents, in DataFrame functions only.

Base rules look at length and repetition. The divergence rule compares a document's
histogram of character classes, and its histogram of common words, with those of
its language by the Jensen-Shannon distance. Languages get their reference from
all documents that pass the base rules. Histograms of short texts say little,
so either comparison needs a minimum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.steps import materialise

#: Very common words of English, German, French and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "that", "der", "die", "und", "den", "von", "mit", "de", "la", "le", "et",
                "les", "des", "que", "el", "en", "los", "se", "del")
#: Character classes whose shares make up the first histogram; all other characters are a last class.
CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"\s", r"[.,;:]")

#: Words of a run that counts as repeated, a power of two.
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
MIN_CLASS_WORDS, MAX_CLASS_DISTANCE = 20, 0.28
MIN_COMMON_WORDS, MAX_BOTH_DISTANCES = 100, 0.38


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in runs of ``REPEAT_WINDOW`` words that occur more than once in the text."""
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(ranked: Column) -> Column:
            same = F.filter(ranked, lambda p, k: F.get(ranked, k - 1)["h"].eqNullSafe(p["h"])
                            | F.get(ranked, k + 1)["h"].eqNullSafe(p["h"]))
            places = F.sort_array(F.transform(same, lambda p: p["i"]))
            start = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("total"))
            return F.aggregate(places, start, lambda a, i: F.struct(
                i.alias("last"), (a["total"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).alias("total")))["total"]

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _with(pairs, count)).otherwise(0)

    def doubled(hashes: Column, reach: int) -> Column:
        """Hashes of runs twice as long, from those of runs of ``reach`` words."""
        return _with(hashes, lambda h: F.zip_with(F.slice(h, F.lit(1), F.size(h) - reach),
                                                  F.slice(h, F.lit(reach + 1), F.size(h)),
                                                  lambda x, y: F.xxhash64(x, y)))

    hashes, reach = F.transform(words, lambda w: F.xxhash64(w)), 1
    while reach < REPEAT_WINDOW:
        hashes, reach = doubled(hashes, reach), 2 * reach
    return F.when(F.size(words) >= REPEAT_WINDOW, _with(hashes, covered)).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts that the rules use, a row per document: see ``quality_rules``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("text"),
                            F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    common = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(*COMMON_WORDS))
    length = F.length("text")
    classes = [length - F.length(F.regexp_replace("text", c + "+", "")) for c in CLASSES]
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        length.cast("long").alias("n_chars"), F.array(*classes).alias("classes"),
        _with(common, lambda x: F.array(*[F.size(x) - F.size(F.array_remove(x, word)) for word in COMMON_WORDS]))
        .alias("common"))


def _distance(counts: list[Column], reference: list[Column]) -> Column:
    """Jensen-Shannon distance of two histograms, 0 (equal) to 1 (nothing in common)."""
    def entropy(p: Column) -> Column:
        return F.when(p > 0, -p * F.log2(p)).otherwise(0.0)

    total, whole = (F.greatest(sum(x[1:], x[0]), F.lit(1)) for x in (counts, reference))
    gain = F.lit(0.0)
    for count, other in zip(counts, reference, strict=True):
        p, q = count / total, other / whole
        gain = gain + entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return F.sqrt(F.greatest(gain, F.lit(0.0)))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Judge every whole text by length, repetition and divergence from its language.

    Reads ``doc_id``, ``text`` and ``lang``. Returns a row per input row: ``doc_id``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words``, ``base_failed``, ``class_distance``,
    ``common_distance`` and ``kept``. Documents without a language form one
    language of their own. Null texts count as empty, and fail the base rules.
    """
    counted = materialise(text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))

    def histogram(name: str, size: int, total: str) -> list[Column]:
        own = [F.col(name)[i] for i in range(size)]
        return [*own, F.col(total) - sum(own[1:], own[0])]

    classes = histogram("classes", len(CLASSES), "n_chars")
    common = histogram("common", len(COMMON_WORDS), "n_words")
    reference = (counted.where("NOT base_failed").groupBy(F.col("lang").alias("language"))
                 .agg(F.array(*[F.sum(c) for c in classes]).alias("class_reference"),
                      F.array(*[F.sum(c) for c in common]).alias("common_reference")))
    judged = counted.join(reference, F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "*", _distance(classes, [F.col("class_reference")[i] for i in range(len(classes))]).alias("class_distance"),
        _distance(common, [F.col("common_reference")[i] for i in range(len(common))]).alias("common_distance"))
    odd = (((F.col("n_words") >= MIN_CLASS_WORDS) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
           | ((F.col("n_words") >= MIN_COMMON_WORDS)
              & (F.col("class_distance") + F.col("common_distance") > MAX_BOTH_DISTANCES)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "class_distance", "common_distance",
                         (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"))
