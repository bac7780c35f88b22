"""Find secrets in texts and drop false alarms with a random forest.

Candidates are long runs of characters as keys, tokens and passwords have them,
and values of any length and with any marks that are assigned to a credential's name.
Each is described by its length, how often its characters change kind, how
much of it dictionary words cover, whether it looks like a path, and by the
words before it.  The forest learns from labelled findings and scores all
candidates.  Everything is DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.sample import bounded_sample
from registry_lake.llm.store import stored

LONG_RUN = r"[A-Za-z0-9+/_\-]{18,}"
# Words that introduce a credential.
NAMED = r"(?i)(password|passwd|pwd|token|secret|api_?key|access_?key|credential)"
# What stands between a name and its value; the short test comes first, as it fails fast.
_ASSIGN = r"""\\{0,2}["']?\s{0,3}[=:]{1,2}>?\s{0,3}\\{0,2}["']?"""
_ASSIGNED = rf"""(?<=[=:>\s"'])(?<=[=:]>?\s{{0,3}}\\{{0,2}}["']?)(?<=(?:{NAMED})[\w\-]{{0,20}}{_ASSIGN})"""
# A value ends at its closing quote, or without quotes at a blank or separator.  Long runs within it are candidates of their own.
_VALUE = "|".join(
    [
        *(rf"(?<={q})(?![^\s{q}]*{LONG_RUN})[^\s{q}]+?(?=\\{{0,2}}{q})" for q in "\"'"),
        rf"""(?![=:>\\]|[^\s"',;&]*{LONG_RUN})[^\s"',;&]*[^\s"',;&.:)\]}}>\\]""",
    ]
)
CANDIDATE = f"{_ASSIGNED}(?:{_VALUE})|{LONG_RUN}"
# Characters that mark where candidates begin and end while a text is cut into words.
OPEN, CLOSE = "\x01", "\x02"
NEAR = 80
# Published forms of credentials, and plain words, which label findings where nobody has.
KNOWN_SECRET = r"^(AKIA[0-9A-Z]{16}|ghp_[A-Za-z0-9]{36}|[0-9a-f]{18}|[0-9a-f]{40})$"
PLAIN_WORD = r"^[A-Za-z][a-z]+([-/_][A-Za-z]?[a-z]+)*$"
DICTIONARY_WORDS = 2000
TRAINING_FINDINGS = 20_000
FEATURES = ["length", "changes", "digits", "capitals", "dictionary", "path", "named", "assigned"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: ``value`` is number ``value_no`` of those in word ``word_no``, both from 0.

    ``around`` is the text that leads up to the value, from two words or the
    candidate before it on, and the value; ``word`` is the part of it without
    blanks, quotes and separators.  Both reach back NEAR characters at most, so
    that a long text without blanks is not repeated for each of its candidates.
    """
    text = F.col("text").cast("string")
    text = F.when(F.contains(text, F.lit(OPEN)) | F.contains(text, F.lit(CLOSE)), F.translate(text, OPEN + CLOSE, "\x03\x03")).otherwise(text)
    docs = docs.where("text is not null").select("doc_id", F.split(F.regexp_replace(text, CANDIDATE, f"{OPEN}$0{CLOSE}"), r"\s+").alias("words"))
    spots = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.contains(F.get("words", i), F.lit(OPEN)))

    def word(i: Column) -> Column:
        return F.coalesce(F.get("words", i), F.lit(""))

    found = F.transform(spots, lambda i: F.struct(i.alias("word_no"), F.split(word(i), f"[{OPEN}{CLOSE}]", -1).alias("parts"), F.concat_ws(" ", word(i - 2), word(i - 1), F.lit("")).alias("led")))
    rows = docs.select("doc_id", F.inline(found))

    def value(n: Column) -> Column:
        before = F.concat(F.when(n == 0, F.translate("led", OPEN + CLOSE, "")).otherwise(F.get("parts", 2 * n - 1)), F.get("parts", 2 * n))
        return F.struct(n.alias("value_no"), F.get("parts", 2 * n + 1).alias("value"), F.right(before, F.lit(NEAR)).alias("before"))

    numbers = F.sequence(F.lit(0), F.floor(F.size("parts") / 2).cast("int") - 1)
    values = rows.select("doc_id", "word_no", F.inline(F.transform(numbers, value)))
    word_start = F.regexp_extract("before", r"""[^\s"',;&?=]*$""", 0)
    return values.select("doc_id", "word_no", "value_no", "value", F.concat(word_start, "value").alias("word"), F.concat("before", "value").alias("around"))


def _dictionary(docs: DataFrame) -> DataFrame:
    """The letter triples of the most frequent words of the corpus: 26 ** 3 rows at most."""
    words = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^a-z]+")).alias("word")).where(F.length("word").between(3, 12))
    top = words.agg(F.expr(f"approx_top_k(word, {DICTIONARY_WORDS}, {10 * DICTIONARY_WORDS})").alias("top"))
    frequent = top.select(F.explode("top.item").alias("word"))
    return frequent.select(_triples("word").alias("triple")).select(F.explode("triple").alias("triple")).distinct()


def _triples(column: str) -> Column:
    """All overlapping triples of the letters of a column."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(F.col(column)), "[^a-z]+", ""), F.lit("(?=([a-z]{3}))"), F.lit(1))


def described(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Candidates with the FEATURES that the forest looks at."""
    values = found.select("value").distinct()
    triples = values.select("value", F.explode(_triples("value")).alias("triple"))
    covered = triples.join(F.broadcast(_dictionary(docs)), "triple").groupBy("value").agg(F.count("*").alias("covered"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    length = F.length("value")
    return found.join(covered, "value", "left").withColumns(
        {
            "length": length.cast("double"),
            "changes": F.length(kinds) / length,
            "digits": F.length(F.regexp_replace("value", "[^0-9]+", "")) / length,
            "capitals": F.length(F.regexp_replace("value", "[^A-Z]+", "")) / length,
            "dictionary": F.coalesce(F.col("covered") / F.greatest(length - 2, F.lit(1)), F.lit(0.0)),
            "path": F.col("word").rlike(r"://|^\.{0,2}/|/.+/").cast("double"),
            "named": F.col("around").rlike(NAMED).cast("double"),
            "assigned": F.col("around").rlike(r"[=:]\s*[\"']?\S+$").cast("double"),
        }
    )


def known_findings(findings: DataFrame) -> DataFrame:
    """Label (``secret`` 1 or 0) the findings that have a published form of credentials or are plain words."""
    label = F.when(F.col("value").rlike(KNOWN_SECRET) & F.col("value").rlike("[0-9]"), 1.0).when(F.col("value").rlike(PLAIN_WORD), 0.0)
    return findings.withColumn("secret", label).where("secret is not null")


def secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``word_no``, ``value_no``, ``value`` and ``score`` of the findings that the forest takes for secrets.

    ``labelled`` has ``value``, ``word``, ``around`` and ``secret``; about
    TRAINING_FINDINGS distinct ones at most of each kind are used.  Without it,
    findings of well-known form are the labels.  If labels of one kind are
    missing there is nothing to learn from, and every candidate is returned
    with a null score.  Null and empty texts have no findings.
    """
    findings = stored(described(stored(candidates(docs), "candidates"), docs), "findings")
    known = known_findings(findings) if labelled is None else described(labelled, docs)
    known = known.dropDuplicates(["value", "around"]).select("value", F.col("secret").cast("double").alias("secret"), *FEATURES)
    known = bounded_sample(known.where("secret = 1"), "value", TRAINING_FINDINGS).unionByName(bounded_sample(known.where("secret = 0"), "value", TRAINING_FINDINGS))
    known = stored(known, "labelled")
    if known.select("secret").distinct().count() < 2:
        return findings.select("doc_id", "word_no", "value_no", "value", F.lit(None).cast("double").alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=20, maxDepth=6, seed=1).fit(vectors.transform(known))
    scored = forest.transform(vectors.transform(findings)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.where(F.col("score") >= threshold).select("doc_id", "word_no", "value_no", "value", "score")
