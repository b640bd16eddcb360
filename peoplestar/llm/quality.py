"""Document quality rules: base counts and divergence from a language's habits.

Two histograms describe a document: its character classes and its use of the
language's most common words. Each is compared with the average histogram of
all documents in the same language by the Jensen-Shannon distance (0 for equal
distributions, 1 for disjoint ones). Machine tables, symbol noise, shouting and
word salad lie far from the reference; prose lies near it. A language's common
words are those that most of its documents hold, so every language that occurs
has its own. Short texts have noisy histograms, so each comparison has a minimum
length below which it does not count. Everything runs as column expressions in
the scan; shuffles carry partial counts and averages per task and language only.

Defined cases: a NULL or empty text has no words and fails the base rules;
documents with a NULL or empty language form a language of their own; a language
of few documents has no reference, and the base rules alone judge its documents;
repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import WORD_GAP, let, packed, stored, whole, window_hashes, words

CLASSES = ("lower", "upper", "digit", "space", "symbol", "other")
SYMBOLS = "#*$%&|<>"
#: Common words compared in each language.
N_COMMON = 8


def repeated_words(tokens: Column, window: int = 8) -> Column:
    """Number of words that lie in a ``window`` of words found twice or more."""
    def covered(pairs: Column) -> Column:
        # sorted by hash, so windows with the same words are neighbours
        alike = lambda p, i: F.coalesce(p["g"] == F.get(pairs, i)["g"], F.lit(False))
        twice = F.filter(pairs, lambda p, i: alike(p, i + 1) | alike(p, i - 1))
        return let(F.sort_array(F.transform(twice, lambda p: p["i"])), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window)))),
            F.lit(0), lambda a, x: a + x))

    def count(g: Column) -> Column:
        pairs = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("g"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(g)) < F.size(g), let(pairs, covered)).otherwise(F.lit(0))

    return F.when(F.size(tokens) > window, let(window_hashes(tokens, window), count)).otherwise(F.lit(0)).cast("long")


def common_words(docs: DataFrame, *, text: str = "text", lang: str = "lang") -> DataFrame:
    """``ref_lang`` and ``common``: the words of letters that most documents of each language hold."""
    held = docs.select(F.coalesce(lang, F.lit("")).alias("ref_lang"), F.explode(F.array_distinct(F.split(whole(text), " "))).alias("word"))
    found = held.groupBy("ref_lang", "word").agg(F.count("*").alias("documents")).where(F.col("word").rlike(r"^\p{L}+$"))
    place = F.row_number().over(Window.partitionBy("ref_lang").orderBy(F.desc("documents"), "word"))
    first = found.withColumn("place", place).where(F.col("place") <= N_COMMON)
    return first.groupBy("ref_lang").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("common"))


def _usage(text: Column, gaps: Column, common: Column) -> Column:
    """How often each common word stands between spaces, then about how many other words there are."""
    def count(w: Column) -> Column:
        left = F.replace(text, F.concat(F.lit(" "), w, F.lit(" ")), F.lit(" "))
        return (F.octet_length(text) - F.octet_length(left)) / (F.octet_length(w) + 1)

    # One expression a word, since these are compiled and the body of an array function is not.
    found = F.filter(F.array(*[count(F.get(common, F.lit(i))) for i in range(N_COMMON)]), lambda x: x.isNotNull())
    return let(found, lambda c: F.concat(c, F.array(F.greatest(
        gaps - F.aggregate(c, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))))


def _measured(docs: DataFrame, references: DataFrame, text: str, lang: str, counts: bool) -> DataFrame:
    """``docs`` packed and joined with their language's row of ``references``, with both
    histograms and, if asked for, the word, line and symbol counts."""
    df = packed(docs, text=whole(text), lang=F.coalesce(lang, F.lit("")))
    df = df.join(references, F.col("lang") == F.col("ref_lang"), "left")
    df = df.select("*", F.regexp_replace("text", r"\p{L}+", "").alias("marks"),
                   F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("upper"))
    df = df.select("*", F.regexp_replace("marks", WORD_GAP, "").alias("signs"))
    df = df.select("*", (F.length("text") - F.length("marks")).alias("letters"),
                   (F.length("marks") - F.length("signs")).alias("gaps"),
                   (F.length("signs") - F.length(F.translate("signs", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                   F.length(F.regexp_replace("signs", r"[^0-9]+", "")).alias("digits"))
    classes = F.array(*[c.cast("double") for c in (
        F.col("letters") - F.col("upper"), F.col("upper"), F.col("digits"), F.col("gaps"), F.col("n_symbols"),
        F.length("signs") - F.col("n_symbols") - F.col("digits"))])
    keep = ["row", "lang", "gaps", *[c for c in references.columns if c != "ref_lang"], classes.alias("classes"),
            _usage(F.col("text"), F.col("gaps"), F.col("common")).alias("usage")]
    if not counts:
        return df.select(*keep)
    tokens = words(F.col("text"))
    lines = F.filter(F.split("text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    return df.select(*keep, "n_symbols", F.size(tokens).cast("long").alias("n_words"),
                     (F.col("letters") + F.length("signs")).cast("long").alias("word_chars"),
                     let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                     let(tokens, lambda t: repeated_words(t)).alias("n_repeat_words"))


def _shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x),
               lambda total: F.when(total > 0, F.transform(counts, lambda x: x / total)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def language_references(docs: DataFrame, *, text: str = "text", lang: str = "lang", min_words: int = 50,
                        min_docs: int = 20) -> DataFrame:
    """Common words of each language and the average histograms over all of its documents of
    about ``min_words`` words or more, each weighing the same; languages of fewer than
    ``min_docs`` such documents are left out."""
    known = stored(common_words(docs, text=text, lang=lang))
    df = _measured(docs, known, text, lang, counts=False).where(F.col("gaps") >= min_words)
    df = df.select("lang", "common", _shares(F.col("classes")).alias("c"), _shares(F.col("usage")).alias("u"))
    mean = lambda col, n: F.filter(F.array(*[F.avg(F.get(col, F.lit(i))) for i in range(n)]), lambda x: x.isNotNull())
    return stored(df.groupBy(F.col("lang").alias("ref_lang")).agg(
        F.first("common").alias("common"), mean("c", len(CLASSES)).alias("ref_classes"), mean("u", N_COMMON + 1).alias("ref_usage"),
        F.count("*").alias("n")).where(F.col("n") >= min_docs).drop("n"))


def judge(docs: DataFrame, references: DataFrame, *, text: str = "text", lang: str = "lang",
          max_class_distance: float = 0.22, max_word_distance: float = 0.22, min_chars: int = 200,
          min_words: int = 100) -> DataFrame:
    """Counts, distances and verdict of each document, with its own columns in ``row``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    8-word windows. ``kept``: passes the base rules and lies within both
    distances of its language, as far as it is long enough to tell."""
    df = _measured(docs, references, text, lang, counts=True)
    far = lambda own, ref: js_distance(_shares(F.col(own)), F.col(ref))
    df = df.select("*", F.when(F.col("word_chars") >= min_chars, far("classes", "ref_classes")).alias("class_distance"),
                   F.when(F.col("n_words") >= min_words, far("usage", "ref_usage")).alias("word_distance"),
                   ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"))
    near = (F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True))
            & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True)))
    return df.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns as they were."""
    return judge(docs, language_references(docs)).where("kept").select("row.*")
