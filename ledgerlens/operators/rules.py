"""Text rules on payment purposes.

Rules are a small configuration table. Their patterns are read once (after a
bounded check of how many there are) and compiled into literal LIKE predicates,
which Catalyst turns into cheap `Contains` tests where a pattern has no inner
wildcard. Beyond the bound, texts are matched through an index of the patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.accounts import sql_text
from ledgerlens.functions.periods import utc_date
from ledgerlens.functions.text import NULL_PATTERN, contains_pattern, matches_any
from ledgerlens.operators.pattern_index import matching_pairs
from ledgerlens.profiles import INCLUDE, REPORT_CODE

PATTERN = "payment_purpose_pattern"
PURPOSE = "payment_purpose"

# Patterns compiled into one predicate at most; more are matched by a join.
MAX_LITERAL_PATTERNS = 256


def rules_for(rules: DataFrame, system: str, report: str = REPORT_CODE, use: str = INCLUDE) -> DataFrame:
    """Rules of one system, report and use, by exact text. Validity dates are not applied."""
    return rules.filter(
        (F.col("asnu_code_fk") == F.lit(system))
        & (F.col("tax_doc_type_code") == F.lit(report))
        & (F.col("use_type") == F.lit(use))
    ).select("id_pk", PATTERN)


def distinct_patterns(rules: DataFrame) -> DataFrame:
    """Distinct patterns, compared exactly; a null pattern gives one null row."""
    return rules.select(PATTERN).distinct()


@dataclass(frozen=True)
class PurposeFilter:
    """Keeps rows whose purpose contains any in-scope pattern; each row at most once."""

    patterns: tuple[str | None, ...] | None
    rules: DataFrame | None = None

    @classmethod
    def from_rules(cls, rules_in_scope: DataFrame, limit: int = MAX_LITERAL_PATTERNS) -> PurposeFilter:
        rows = distinct_patterns(rules_in_scope).limit(limit + 1).collect()
        if len(rows) <= limit:
            return cls(tuple(sorted((r[0] for r in rows), key=lambda p: (p is None, p or ""))))
        return cls(None, distinct_patterns(rules_in_scope))

    @property
    def is_literal(self) -> bool:
        return self.patterns is not None

    def predicate(self, text: str = PURPOSE) -> Column:
        """The match as a column; only available for a bounded pattern set."""
        if self.patterns is None:
            raise ValueError("pattern set is too large for a single predicate; use apply()")
        return matches_any(text, self.patterns)

    def apply(self, df: DataFrame, text: str = PURPOSE) -> DataFrame:
        if self.patterns is not None:
            return df.filter(self.predicate(text))
        found = matching_pairs(df.select(text), self.rules.select(_read_as_text())).select("text").distinct()
        return df.join(found, F.col(text) == F.col("text"), "left_semi")


def with_match(df: DataFrame, purpose: PurposeFilter | DatedPurposeFilter, name: str, keys: Sequence[str] = (PURPOSE, "partition_dt")) -> DataFrame:
    """All rows of `df`, with a column saying whether the filter keeps them.

    `keys` are the columns that the filter looks at. A rule set too large for a predicate is matched against their
    distinct values.
    """
    if purpose.is_literal:
        return df.withColumn(name, F.coalesce(purpose.predicate(), F.lit(False)))
    found = purpose.apply(df.select(*keys).distinct()).select(*[F.col(k).alias(f"__{k}") for k in keys], F.lit(True).alias(name))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(found, same, "left").withColumn(name, F.coalesce(name, F.lit(False))).drop(*[f"__{k}" for k in keys])


def _read_as_text() -> Column:
    """A rule's pattern; a null one reads as the text `null`."""
    return F.coalesce(F.col(PATTERN), F.lit(NULL_PATTERN)).alias("pattern")


def _like(text: str) -> Column:
    """The text contains the pattern that the joined rule row holds."""
    return F.like(F.col(text), F.concat(F.lit("%"), F.coalesce(F.col(PATTERN), F.lit(NULL_PATTERN)), F.lit("%")))


@dataclass(frozen=True)
class DatedPurposeFilter:
    """Keeps rows whose purpose contains a pattern of a rule valid on the row's UTC load day.

    A rule is valid from its start_date to its end_date, inclusive; a row with
    no load timestamp matches no dated rule.
    """

    rules: tuple[tuple[str | None, object, object], ...] | None
    table: DataFrame | None = None

    @property
    def is_literal(self) -> bool:
        return self.rules is not None

    @classmethod
    def from_rules(cls, rules_in_scope: DataFrame, limit: int = MAX_LITERAL_PATTERNS) -> DatedPurposeFilter:
        dated = rules_in_scope.select(PATTERN, "start_date", "end_date").distinct()
        rows = dated.limit(limit + 1).collect()
        if len(rows) <= limit:
            return cls(tuple((r[0], r[1], r[2]) for r in rows))
        return cls(None, dated)

    def predicate(self, text: str = PURPOSE, at: str = "partition_dt") -> Column:
        if self.rules is None:
            raise ValueError("rule set is too large for a single predicate; use apply()")
        if not self.rules:
            return F.lit(False)
        day = f"date_from_unix_date(CAST(floor(unix_micros({at}) / 86400000000) AS INT))"
        terms = [
            f"({text} LIKE {sql_text(contains_pattern(p))} AND {day} BETWEEN DATE {sql_text(str(s))} AND DATE {sql_text(str(e))})"
            for p, s, e in self.rules
        ]
        return F.expr(" OR ".join(terms))

    def apply(self, df: DataFrame, text: str = PURPOSE, at: str = "partition_dt") -> DataFrame:
        if self.rules is not None:
            return df.filter(self.predicate(text, at))
        valid = utc_date(at).between(F.col("start_date"), F.col("end_date"))
        return df.join(self.table, _like(text) & valid, "left_semi")


def rule_hit_counts(postings: DataFrame, rules_in_scope: DataFrame, system_col: str = "asnu_code_fk") -> DataFrame:
    """Matches per rule: postings of the rule's system whose purpose contains its pattern.

    Up to the bound, rules are folded in as literal predicates, one conditional
    count per rule, so the postings are scanned once with no join. A larger
    rule table is joined.
    """
    rules = rules_in_scope.select("id_pk", system_col, PATTERN).limit(MAX_LITERAL_PATTERNS + 1).collect()
    if len(rules) > MAX_LITERAL_PATTERNS:
        counted = rule_matches(postings.select(system_col, PURPOSE), rules_in_scope.select("id_pk", system_col, PATTERN), system_col)
        hits = counted.groupBy(F.col("rule_id_pk").alias("id_pk")).agg(F.count(F.lit(1)).alias("matches"))
        return rules_in_scope.join(hits, "id_pk", "left").select(
            "id_pk", system_col, PATTERN, F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
        )
    if not rules:
        return rules_in_scope.select("id_pk", system_col, PATTERN, F.lit(0).cast("long").alias("matches"))
    aggs = [
        F.count(
            F.when((F.col(system_col) == F.lit(r[system_col])) & matches_any(PURPOSE, [r[PATTERN]]), F.lit(1))
        ).alias(f"__hits_{i}")
        for i, r in enumerate(rules)
    ]
    counted = postings.agg(*aggs)
    stacked = counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r["id_pk"]).cast("long").alias("id_pk"), F.col(f"__hits_{i}").alias("matches"))
                    for i, r in enumerate(rules)
                ]
            )
        )
    )
    return rules_in_scope.join(stacked, "id_pk", "left").select(
        "id_pk", system_col, PATTERN, F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


def rule_matches(postings: DataFrame, rules: DataFrame, system_col: str = "asnu_code_fk", text: str = PURPOSE) -> DataFrame:
    """One row per (posting, rule of its system whose pattern its text contains), rule columns attached as `rule_<name>`.

    Up to the bound, each rule is a literal predicate and the matched rules are inlined. A larger rule table is joined.
    """
    found = rules.limit(MAX_LITERAL_PATTERNS + 1).collect()
    if not 0 < len(found) <= MAX_LITERAL_PATTERNS:
        named = rules.select(*[F.col(c).alias(f"rule_{c}") for c in rules.columns], _read_as_text())
        pairs = matching_pairs(postings.select(text), named.select("pattern")).withColumnRenamed("text", "__text")
        matched = pairs.join(named, "pattern").drop("pattern")
        return postings.join(matched, (F.col(text) == F.col("__text")) & (F.col(system_col) == F.col(f"rule_{system_col}"))).drop("__text")
    matched = [
        F.when(
            (F.col(system_col) == F.lit(rule[system_col])) & matches_any(text, [rule[PATTERN]]),
            F.struct(*[F.lit(rule[f.name]).cast(f.dataType).alias(f"rule_{f.name}") for f in rules.schema.fields]),
        )
        for rule in found
    ]
    return postings.select("*", F.inline(F.array_compact(F.array(*matched))))


def preview_rules(new_patterns: DataFrame, postings: DataFrame, current: PurposeFilter) -> DataFrame:
    """(payment_purpose_pattern, matches, new_matches) for each distinct new pattern, to judge an import before it is made.

    matches counts the postings whose purpose contains the pattern, new_matches those of them that no current rule
    matches. Postings are counted for each purpose first, so every purpose is matched once.
    """
    by_purpose = postings.where(f"{PURPOSE} IS NOT NULL").groupBy(F.col(PURPOSE).alias("text")).agg(F.count("*").alias("postings"))
    known = current.apply(by_purpose.select("text"), "text").select("text", F.lit(True).alias("known"))
    pairs = matching_pairs(by_purpose.join(known, "text", "left"), new_patterns.select(PATTERN))
    counted = pairs.groupBy(F.col("pattern").alias(PATTERN)).agg(
        F.sum("postings").alias("matches"), F.sum(F.expr("IF(known, 0, postings)")).alias("new_matches")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return new_patterns.select(PATTERN).distinct().join(counted, PATTERN, "left").select(PATTERN, zero("matches"), zero("new_matches"))
