"""Quality filtering with learned decision lists.

A document is described by counts that Spark computes from its whole text. A
bounded sample of labelled documents trains an ordered list of rules by
sequential covering: each rule is a conjunction of thresholds that is grown on
one part of the sample and pruned on the other. The list is then emitted as one
Spark ``CASE WHEN`` expression, so filtering runs inside the JVM.

Null and empty texts have all counts 0 and fail the base rule. Repeated rows
are judged alike; extra columns of the input are carried through unless their
name is one of the statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

#: Ratios that rules may test, each from the counts of one document.
FEATURES: dict[str, str] = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "n_words": "cast(n_words as double)",
}


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def starts_by_sorting(keys: Column) -> Column:
        same = lambda s, other: F.coalesce(s["h"] == other["h"], F.lit(False))
        ordered = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda s, i: same(s, F.get(o, i + 1)) | same(s, F.get(o, i - 1))), lambda s: s["i"])))

    def starts_by_lookup(keys: Column, repeated: Column) -> Column:
        return F.filter(F.transform(keys, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull())

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def count(keys: Column, repeated: Column) -> Column:
        # Looking up a few repeated windows is cheaper than sorting all with their places.
        return F.when(F.size(repeated) == 0, F.lit(0).cast("long")).otherwise(_bind(
            F.when(F.size(repeated) <= 32, starts_by_lookup(keys, repeated)).otherwise(starts_by_sorting(keys)), covered))

    def repeated(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, i: h == F.get(ordered, i + 1)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _bind(_bind(hashes, windows), lambda keys: _bind(
        _bind(F.sort_array(keys), repeated), lambda again: count(keys, again)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS`` (long) to every row of ``docs``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words in three-word windows found at least twice in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = _bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    dup_lines = _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*COUNTS, "_counts")]
    return docs.select(
        *kept, counted.alias("_counts"), dup_lines.alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
    ).select("*", "_counts.*").drop("_counts")


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    """``feature > bound`` or, with ``above`` false, ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.bound!r}D"

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.bound) == self.above


@dataclass(frozen=True)
class Rule:
    """Rejects a document when all its tests hold."""

    tests: tuple[Test, ...]
    precision: float
    covered: int

    def holds(self, row: dict) -> bool:
        return all(t.holds(row) for t in self.tests)


def _precision(rows: Sequence[dict], tests: Sequence[Test]) -> tuple[float, int]:
    """Share of rejected rows that are labelled bad (with one imagined good row), and their number."""
    hit = [r["bad"] for r in rows if all(t.holds(r) for t in tests)]
    return sum(hit) / (len(hit) + 1), len(hit)


def _candidates(rows: Sequence[dict], steps: int = 24) -> list[Test]:
    found = []
    for name in FEATURES:
        values = sorted({r[name] for r in rows if r["bad"]})
        bounds = {values[len(values) * k // steps] for k in range(steps)} if values else set()
        found += [Test(name, above, b) for b in sorted(bounds) for above in (True, False)]
    return found


def _grow(rows: Sequence[dict], max_tests: int) -> list[Test]:
    """Add the test with the largest gain of information until no bad rows are mixed with good ones."""
    from math import log2

    tests: list[Test] = []
    while rows and len(tests) < max_tests:
        before = sum(r["bad"] for r in rows) / len(rows)
        best, best_gain = None, 0.0
        if before in (0.0, 1.0):
            break
        for test in _candidates(rows):
            hit = [r["bad"] for r in rows if test.holds(r)]
            bad = sum(hit)
            gain = bad * (log2(bad / len(hit)) - log2(before)) if bad else 0.0
            if gain > best_gain + 1e-9:
                best, best_gain = test, gain
        if best is None:
            break
        tests.append(best)
        rows = [r for r in rows if best.holds(r)]
    return tests


def learn_rules(rows: Sequence[dict], min_precision: float = 0.9, min_covered: int = 3,
                max_rules: int = 12, max_tests: int = 3) -> list[Rule]:
    """An ordered decision list of rejecting rules from labelled statistics.

    ``rows`` have the values of ``FEATURES`` and ``bad`` (0 or 1). Two thirds
    of them grow a rule, the rest prune its last tests. Rules below
    ``min_precision`` on all remaining rows end the search, so that clean
    documents stay. Without bad rows the list is empty.
    """
    left, rules = list(rows), []
    while len(rules) < max_rules and any(r["bad"] for r in left):
        grow = [r for i, r in enumerate(left) if i % 3]
        prune = [r for i, r in enumerate(left) if i % 3 == 0]
        tests = _grow(grow, max_tests)
        if not tests:
            break
        tests = max((tests[:k] for k in range(len(tests), 0, -1)), key=lambda t: _precision(prune, t)[0])
        precision, covered = _precision(left, tests)
        if precision < min_precision or covered < min_covered:
            break
        rules.append(Rule(tuple(tests), precision, covered))
        left = [r for r in left if not rules[-1].holds(r)]
    return rules


def rule_number(rules: Sequence[Rule]) -> Column:
    """The 1-based number of the first rule that rejects the row, else null."""
    chain = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = reduce(lambda a, b: a & b, [F.expr(t.sql()) for t in rule.tests])
        chain = F.when(test, F.lit(number)).otherwise(chain)
    return chain


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample_rows: int) -> list[dict]:
    """Statistics and labels of at most ``sample_rows`` labelled documents, chosen by hash of their id."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = text_statistics(texts).where(~base_failed()).select(
        F.xxhash64("doc_id").alias("_order"), (F.col("_quality") == 0).cast("int").alias("bad"),
        *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()])
    return [r.asDict() for r in sorted(measured.collect())]


def judge(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """``docs`` with its statistics, ``base_failed``, ``rule`` and ``kept``.

    ``labels`` has doc_id and quality (0: bad). The rules are learnt from at
    most ``sample_rows`` labelled documents; every document is judged.
    """
    rules = learn_rules(labelled_statistics(docs, labels, sample_rows))
    clash = [c for c in ("base_failed", "rule", "kept") if c in docs.columns]
    return (text_statistics(docs.drop(*clash))
            .withColumn("base_failed", base_failed())
            .withColumn("rule", rule_number(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither the base rule nor a learned rule rejects."""
    # A filter on a column that is not deterministic stays above the counts; else each test would count again.
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))
    judged = judge(packed, labels).withColumn("_partition", F.spark_partition_id())
    return judged.where("kept and _partition >= 0").select("_document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of ``documents`` with rules learnt from ``labels``."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                   spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
