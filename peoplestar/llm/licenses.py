"""License of every file, from its own notice or its directory's license file.

An SPDX tag names the license by itself. Otherwise text that speaks of a license
or copyright is compared with the wording of known licenses by the cosine of
their TF-IDF vectors: single lines and title paragraphs with one-line notices;
paragraphs, and everything up to the end of a license's disclaimer, with license
texts and file headers. The vectors are sparse, so the comparison is a join on
shared terms. A file named LICENSE, LICENCE or COPYING speaks for its directory:
a file without a notice of its own inherits the license of the nearest directory
above it that has one. Directories are resolved once each, however many files
they hold.

Defined cases: NULL texts have no notice; a NULL path has no directory; several
notices in one file or directory: the most similar counts, then the first by
name; a tag's "only" and "or later" are left out; an empty table has no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import NOTICES, PASSAGES
from .text import whole, words

_TERM_GAP = r"[^a-z0-9.]+|\.(?![0-9])"
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*(\(?[a-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[()a-z0-9.+-]+)*)"
#: Conditions and disclaimer of a license text that stretches over several paragraphs.
_CONDITIONS = r"(?is)redistribution and use in source.{200,4000}?such\W+damages?"
#: Ordinary prose shares many small words with a passage, so that has to be closer than a notice.
MIN_PASSAGE_COSINE = 0.8


def _template_terms() -> tuple[list[tuple[int, str, bool, str, float]], dict[str, float]]:
    """(template, license, passage or not, term, weight) as unit vectors, and the IDF of each term."""
    texts = [(name, False, text) for name, text in NOTICES] + [(name, True, text) for name, text in PASSAGES]
    counts = [Counter(t for t in re.split(_TERM_GAP, text.lower()) if t) for *_, text in texts]
    found = Counter(t for c in counts for t in c)
    idf = {t: math.log((1 + len(texts)) / (1 + n)) + 1 for t, n in found.items()}
    norm = [math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items())) for c in counts]
    return [(i, name, passage, t, n * idf[t] / norm[i])
            for i, ((name, passage, _), c) in enumerate(zip(texts, counts)) for t, n in c.items()], idf


def own_licenses(files: DataFrame, min_cosine: float = 0.5) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of the files that carry a notice."""
    weights, idf = _template_terms()
    spark = files.sparkSession
    templates = F.broadcast(spark.createDataFrame(weights, "template int, license string, passage boolean, term string, weight double"))
    idfs = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    unseen = math.log(1 + len(NOTICES) + len(PASSAGES)) + 1  # terms of no template still lengthen a part's vector
    speaks = lambda part: part.rlike("(?i)licen[sc]e|copyright")
    speaking = files.where(speaks(whole("text")))
    # Comment marks at the start of a line are no part of a blank line or a paragraph.
    plain = F.regexp_replace("text", r"(?m)^[ \t]*(?:[#*;%]+|//+|/\*+|--+|<!--)?[ \t\r]*", "")
    parts = F.array_distinct(F.concat(F.split("text", "\n"), F.split(plain, r"\n{2,}"), F.regexp_extract_all(plain, F.lit(_CONDITIONS), F.lit(0))))
    lines = speaking.select("path", F.posexplode(F.filter(parts, speaks)).alias("line", "notice"))
    terms = (lines.select("path", "line", F.explode(words(F.lower("notice"), _TERM_GAP)).alias("term"))
             .groupBy("path", "line", "term").count().join(idfs, "term", "left")
             .select("path", "line", "term", (F.col("count") * F.coalesce("idf", F.lit(unseen))).alias("tfidf")))
    norms = terms.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("tfidf") ** 2)).alias("norm"))
    scored = (terms.join(templates, "term").groupBy("path", "line", "template", "license", "passage")
              .agg(F.sum(F.col("tfidf") * F.col("weight")).alias("dot"))
              .join(norms, ["path", "line"]).select("path", "license", "passage", (F.col("dot") / F.col("norm")).alias("cosine")))
    near = F.col("cosine") >= F.when(F.col("passage"), F.greatest(F.lit(min_cosine), F.lit(MIN_PASSAGE_COSINE))).otherwise(min_cosine)
    tag = F.regexp_replace(F.regexp_extract("text", _TAG, 1), r"(?i)(?<=[0-9])(?:-only|-or-later|\+)", "")
    # A tag is certain, so it comes before any likeness.
    tagged = speaking.select("path", tag.alias("license"), F.lit(1.0).alias("cosine"), F.lit(0).alias("rank")).where("license != ''")
    found = scored.where(near).select("path", "license", "cosine", F.lit(1).alias("rank")).union(tagged)
    best = F.min(F.struct("rank", (-F.col("cosine")).alias("far"), "license"))
    return found.groupBy("path").agg(best.alias("b")).select("path", "b.license", (-F.col("b.far")).alias("cosine"))


def scan_licenses(files: DataFrame, min_cosine: float = 0.5) -> DataFrame:
    """``path``, ``license``, ``cosine`` and the ``origin`` of the finding (a path) for
    every file of ``files`` (``path``, ``text``); all NULL where no license applies."""
    own = own_licenses(files, min_cosine)
    directory = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    speaking = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(r"(?i)^(licen[sc]e|copying)"))
    rules = speaking.groupBy(directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "path", "license")).alias("rule"))
    directories = files.where(F.col("path").isNotNull()).select(directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(rules, "above")
               .groupBy("directory").agg(F.max_by("rule", F.length("above")).alias("rule")))
    found = files.select("path").join(own.withColumnRenamed("path", "own_path"), F.col("path") == F.col("own_path"), "left")
    found = found.select("path", directory(F.col("path")).alias("directory"), "license", "cosine").join(nearest, "directory", "left")
    inherited = F.col("license").isNull()
    return found.select("path", F.coalesce("license", "rule.license").alias("license"),
                        F.when(inherited, -F.col("rule.far")).otherwise(F.col("cosine")).alias("cosine"),
                        F.when(inherited, F.col("rule.path")).otherwise(F.col("path")).alias("origin"))
