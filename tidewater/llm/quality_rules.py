"""Quality rules with a ledger of failures that policies are applied to later.

Every rule is evaluated once for each text. The ledger keeps the measurements and one bit
for each failed rule. A policy is a set of rules under a version; applying another policy,
or counting what each rule rejects alone, reads only the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import measures as m
from tidewater.llm.texts import free_name, keep_where

# Rule name and its failure condition over the ledger's measurements. A rule's position is
# its bit: new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    # one repeated line of three is no sign of a menu or a log
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "shouting": "10 * n_shouts > n_words",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ["few_words", "repeated_words"]
POLICIES = {
    "2024-1": [*BASE, "many_symbols"],
    "2024-2": [*BASE, "many_symbols", "repeated_lines", "shouting", "long_words"],
}
LATEST = "2024-2"


def mask(rules: list[str]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in {*rules})


def with_ledger(docs: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """Add struct column ``name``: the measurements of the text and ``failures``, the rule bits.

    A null text counts as empty and fails ``few_words``. All other columns stay as they are.
    """
    words, windows, counts = (free_name(docs, f"{name}_{part}") for part in ("words", "windows", "counts"))
    text = F.col(text_col)
    measured = (
        docs.withColumn(words, m.words_of(text))
        .withColumn(windows, m.word_windows(F.col(words)))
        .withColumn(counts, F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            m.count_of(text, "[#*$%&|<>]").alias("n_symbols"),
            m.let(m.lines_with_words(text), lambda lines: F.struct(
                F.size(lines).cast("bigint").alias("all"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("repeated"),
            )).alias("lines"),
            m.words_in_repeats(F.col(windows)).alias("n_repeat_words"),
            m.count_of(text, "!!").alias("n_shouts"),
        ))
    )
    names = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_shouts")
    values = [F.col(counts)[c].alias(c) for c in names]
    values += [F.col(counts)["lines"]["all"].alias("n_lines"), F.col(counts)["lines"]["repeated"].alias("n_dup_lines")]
    measured = measured.withColumn(name, F.struct(*values)).drop(words, windows, counts)
    return measured.withColumn(name, F.col(name).withField("failures", _failures(name)))


def _failures(name: str) -> Column:
    """The rule bits over the measurements in struct ``name``."""
    measured = "n_words word_chars n_symbols n_repeat_words n_shouts n_lines n_dup_lines".split()
    bits = F.lit(0)
    for bit, condition in enumerate(RULES.values()):
        condition = " ".join(f"`{name}`.{word}" if word in measured else word for word in condition.split())
        bits = bits + F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0))
    return bits


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: one row for each row of ``docs`` with the id, measurements and failures."""
    ledger = free_name(docs, "ledger")
    return with_ledger(docs.select(id_col, text_col), ledger, text_col).select(id_col, f"{ledger}.*")


def passes(failures: Column, rules: list[str]) -> Column:
    return failures.bitwiseAND(F.lit(mask(rules))) == 0


def apply_policy(ledger: DataFrame, version: str = LATEST) -> DataFrame:
    """Add ``base_failed`` and ``kept``, the verdict of the policy."""
    return ledger.withColumn("base_failed", ~passes(F.col("failures"), BASE)).withColumn(
        "kept", passes(F.col("failures"), [*BASE, *POLICIES[version]])
    )


def ablations(ledger: DataFrame, version: str = LATEST) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that no other rule rejects.

    ``kept_without`` is the number of documents the policy would keep without the rule.
    """
    all_bits = mask(POLICIES[version])
    failures = F.col("failures").bitwiseAND(F.lit(all_bits))
    by_bits = ledger.groupBy(failures.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in POLICIES[version]
    ]))
    each = by_bits.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("bits") == F.col("bit")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(fails).alias("failed"), total(alone).alias("failed_alone"),
        total(alone | (F.col("bits") == 0)).alias("kept_without"),
    )


def keep_good_documents(docs: DataFrame, version: str = LATEST, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with their columns."""
    ledger = free_name(docs, "ledger")
    kept = passes(F.col(ledger)["failures"], [*BASE, *POLICIES[version]])
    return keep_where(with_ledger(docs, ledger, text_col), kept).select(docs.columns)
