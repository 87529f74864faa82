"""Detect credentials and use corpus-wide ownership counts to distinguish live ones from copied examples.

A regex cannot distinguish a real key from one in a tutorial, but ownership can: an example appears under
many owners, while a real credential appears under one, possibly in several of that owner's repositories.
This module uses only built-in Spark functions. Candidates are hashed in the task that finds them,
so no plaintext secret is written to a shuffle file or a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.llm.documents import KEY, annotate, select_with_key
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
UNCLEAR = "unclear"


@dataclass(frozen=True)
class Rule:
    """A detection rule using the leftmost, non-overlapping matches of a Java regex. Matches must never be empty.

    The candidate is capture group ``group``, which must end where the match ends. A candidate that is shorter
    than ``min_length`` or does not match ``must_contain`` is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    must_contain: str = ""


ASSIGNMENT = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    8,
    2,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{12,}", 16)
HEX_KEY = Rule("hex", r"[0-9a-f]{32,}", 32)
# Tokens with no known format. A match alone is too noisy to report; it matters once ownership marks it as live.
OPAQUE_TOKEN = Rule(
    "opaque",
    r"[A-Za-z0-9_-]{24,}",
    24,
    must_contain=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
)
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY, OPAQUE_TOKEN)

# Common placeholders for real credentials.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|12345678"
)


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    rules: Sequence[Rule] = RULES,
    min_example_owners: int = 3,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Add a ``secrets`` column listing the candidates in ``text``, sorted by start offset and then by rule order.

    ``owner`` and ``repository`` are column names; nulls count as a single unknown owner or repository. Each
    candidate has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``match_start`` (the offset
    of the full match, which for an assignment begins at the name), ``kind``, the SHA-256
    ``digest`` of its value, the number of ``owners`` and ``repositories`` with that value, and a ``verdict``:

    - ``example`` if it has at least ``min_example_owners`` owners or is a placeholder;
    - ``live`` if it has one owner and at least ``min_entropy`` bits of entropy per character;
    - ``unclear`` otherwise.

    Null or empty text has no candidates. See :mod:`lateflow.llm.documents` for how duplicate rows, null ids
    and extra columns are handled. Empty input produces empty output.
    """
    candidates = materialize(find_candidates(docs, owner, repository, rules))
    verdict = (
        F.when(
            (F.col("owners") >= min_example_owners) | F.col("is_placeholder"), EXAMPLE
        )
        .when((F.col("owners") == 1) & (F.col("entropy") >= min_entropy), LIVE)
        .otherwise(UNCLEAR)
    )
    offset_cols = ("start", "end", "match_start")
    secret = F.struct(
        *offset_cols,
        "kind",
        "digest",
        "owners",
        "repositories",
        verdict.alias("verdict"),
    )
    sorted_secrets = F.sort_array(
        F.collect_set(F.struct("start", "rule", secret.alias("secret")))
    )
    with_counts = lookup_join(
        candidates,
        materialize(count_owners_and_repositories(candidates)),
        ["digest"],
        "inner",
    )
    findings = materialize(
        with_counts.groupBy(*KEY).agg(sorted_secrets["secret"].alias("secrets"))
    )
    return annotate(
        docs,
        findings,
        lambda finding: {"secrets": F.coalesce(finding.secrets, F.array())},
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``digest``. Partial aggregation handles hot keys."""
    return candidates.groupBy("digest").agg(
        F.count_distinct(F.struct("owner")).alias("owners"),
        F.count_distinct(F.struct("owner", "repository")).alias("repositories"),
    )


def find_candidates(
    docs: DataFrame, owner: str, repository: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per candidate, owner and repository, with its offsets and its value's ``digest`` and entropy.

    Spark returns the text of all matches but not their offsets, so each end offset is computed as the
    running sum of the lengths of the matches and the gaps before them.
    """
    key_cols = [*KEY, "owner", "repository"]
    matched = select_with_key(
        docs, F.col(owner).alias("owner"), F.col(repository).alias("repository")
    ).withColumns(
        {
            f"matches_{i}": F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for i, rule in enumerate(rules)
        }
    )
    match_deltas = F.concat(
        *(
            _compute_match_deltas(i, rule, F.col(f"matches_{i}"))
            for i, rule in enumerate(rules)
        )
    )
    hashed = matched.select(*key_cols, F.inline(match_deltas)).withColumns(
        {
            "length": F.length("value"),
            "digest": F.sha2("value", 256),
            "entropy": _entropy(F.col("value")),
            "is_placeholder": F.col("value").rlike(_PLACEHOLDER),
        }
    )
    running_window = (
        Window.partitionBy(*key_cols, "rule")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        hashed.drop("value")
        .repartition(*KEY)
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .filter("passes")
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "match_start": F.col("end") - F.col("match_length"),
            }
        )
        .select(
            *key_cols,
            "rule",
            "kind",
            "start",
            "end",
            "match_start",
            "digest",
            "entropy",
            "is_placeholder",
        )
    )


def _compute_match_deltas(rule_index: int, rule: Rule, matches: Column) -> Column:
    """Return every match of a rule, valid or not, with its end offset relative to the end of the previous match."""

    def build_delta(pair: Column, ordinal: Column) -> Column:
        value = (
            F.regexp_extract(pair.match, rule.pattern, rule.group)
            if rule.group
            else pair.match
        )
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (F.length(pair.gap) + F.length(pair.match)).alias("advance"),
            F.length(pair.match).alias("match_length"),
            value.alias("value"),
            (
                (F.length(value) >= rule.min_length) & value.rlike(rule.must_contain)
            ).alias("passes"),
        )

    gaps = F.when(
        F.size(matches) > 0, F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    ).otherwise(F.array())
    return F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")), build_delta
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
