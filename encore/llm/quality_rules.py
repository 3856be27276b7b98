"""Quality rules as a ledger: every rule is evaluated once, policies are bit masks over the results.

``ledger`` measures each text once and stores which rules it fails as bits of one number, beside the
measurements. A policy is a versioned set of rules; applying one, or asking what a rule costs, reads
the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.measures import FIELDS, measures


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements."""

    bit: int
    name: str
    fails: str


#: A bit keeps its meaning for ever: new rules take new bits, and old ledgers stay readable.
RULES = [
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > 2 * n_words"),
    Rule(3, "capitals", "100 * n_capitals > 40 * n_letters"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(5, "stutter", "100 * n_stutters > 20 * n_words"),
    Rule(6, "odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in set(rules))


#: Versioned policies: a document is kept if it fails none of the policy's rules.
POLICIES = {
    "base": mask(["few_words", "repeated_phrases"]),
    "v1": mask(["few_words", "repeated_phrases", "symbols", "capitals"]),
    "v2": mask(rule.name for rule in RULES),
}


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with a struct ``measured`` and the bits ``failed_rules``.

    A null or empty text has no words, so it fails ``few_words``. Repeated rows stay. Columns of
    ``docs`` named ``measured`` or ``failed_rules`` are replaced.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "measured", "failed_rules")]
    taken = docs.select(*rest, measures(F.col(f"`{text}`")).alias("measured"))
    failed = F.lit(0).cast("bigint")
    for rule in RULES:
        condition = rule.fails
        for field in sorted(FIELDS, key=len, reverse=True):
            condition = _qualified(condition, field)
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << rule.bit)).otherwise(0).cast("bigint"))
    return taken.withColumn("failed_rules", failed)


def _qualified(condition: str, field: str) -> str:
    return " ".join(f"measured.{field}" if word == field else word for word in condition.split(" "))


def passes(policy: int, failed: str | Column = "failed_rules") -> Column:
    """Whether a document fails no rule of the policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy).cast("bigint")) == 0


def ablations(ledgers: DataFrame, policies: dict[str, int] = POLICIES) -> DataFrame:
    """For each policy and rule: documents that fail the rule, and those only this rule rejects.

    Columns policy, rule, documents, failed, only_this (long). One aggregation over the ledger; an
    empty ledger gives rows of zeros.
    """
    wanted = [(p, r) for p in sorted(policies) for r in RULES if policies[p] >> r.bit & 1]
    ones = []
    for i, (policy, rule) in enumerate(wanted):
        bit = F.lit(1 << rule.bit).cast("bigint")
        among = F.col("failed_rules").bitwiseAND(F.lit(policies[policy]).cast("bigint"))
        ones += [
            F.count_if(among.bitwiseAND(bit) != 0).alias(f"failed_{i}"),
            F.count_if(among == bit).alias(f"only_{i}"),
        ]
    totals = ledgers.agg(F.count(F.lit(1)).alias("documents"), *ones)
    rows = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.col("documents"),
            F.col(f"failed_{i}").alias("failed"),
            F.col(f"only_{i}").alias("only_this"),
        )
        for i, (policy, rule) in enumerate(wanted)
    ]
    return totals.select(F.inline(F.array(*rows)))
