"""Credential detection using regex rules and proximity matching.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence (``strong``)
matches are always reported. Ambiguous ones, such as a username, a URL or a random-looking string, are
reported only when an interval join finds a complementary part nearby in the same scope. No Python runs on
the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomtide.llm.documents import ROW_KEY, join_on_row_key, add_row_keys
from bloomtide.llm.spans import bind_once, redact
from bloomtide.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope_break"


class SecretRule(NamedTuple):
    """A detection rule. Non-overlapping, left-to-right matches of ``pattern`` are validated by the ``check`` regex.

    ``cues`` is a prefilter: a text must contain one to match. ``partners`` lists the roles a secret can link to.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""
    cues: tuple[str, ...] = ("",)
    partners: tuple[str, ...] = (IDENTIFIER, ENDPOINT)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""
_NAME_START_PATTERN = r"(?i)(?<![a-z])"
_ASSIGNMENT_OPERATORS = (":", "=")

RULES = (
    SecretRule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        strong=True,
        check=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
        cues=_ASSIGNMENT_OPERATORS,
    ),
    SecretRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    SecretRule("hex", SECRET, "[0-9a-f]{24,}", strong=True, partners=(IDENTIFIER,)),
    SecretRule(
        "url_login",
        SECRET,
        r"(?<=://)[^\s:/@]{1,128}:[^\s/@]{1,256}(?=@)",
        strong=True,
        cues=("://",),
    ),
    SecretRule(
        "passphrase",
        SECRET,
        rf"{_NAME_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|(?:access|account|secret)_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}}",
        cues=_ASSIGNMENT_OPERATORS,
    ),
    SecretRule(
        "opaque",
        SECRET,
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        partners=(IDENTIFIER,),
    ),
    SecretRule("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule(
        "account",
        IDENTIFIER,
        rf"{_NAME_START_PATTERN}(?:login|uid|(?:user|account)(?:_?(?:name|s?id))?|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{2,}}",
    ),
    SecretRule("url", ENDPOINT, rf"\b[a-z][a-z0-9+]{{1,20}}://{_VALUE_CHAR_PATTERN}+"),
    SecretRule(
        "host",
        ENDPOINT,
        rf"{_NAME_START_PATTERN}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9][a-z0-9.:-]{{2,}}+(?!/)",
    ),
    # A blank line, a config section header, or a line of dashes.
    SecretRule(
        "scope_break",
        SCOPE_BREAK,
        r"\n[\x20\t]*+(?:\[[^\]\n]{1,80}\]|-{3,})?[\x20\t\r]*+(?=\n)",
    ),
)


def _may_match(rule: SecretRule, text: Column) -> Column:
    return reduce(or_, map(text.contains, rule.cues)) & text.rlike(rule.pattern)


def _extract_matches(rule: SecretRule, text: Column) -> Column:
    """Return each match's length, the length of the preceding gap, and whether it passes the rule's check."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("size"),
            match.rlike(rule.check).alias("ok"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(rule.pattern), 0), zip_with_gaps)


def _lookup_by_rule(values: list) -> Column:
    return F.lit(values)[F.col("rule")]


def _find_candidate_parts(keyed_df: DataFrame) -> DataFrame:
    """Return each candidate's ``rule``, ``start``, ``end`` and ``scope`` for texts that may contain a credential.

    Only match metadata is shuffled. Each window partition holds one text's matches, even if its row is duplicated.
    """
    text = F.col("text")
    candidates_df = keyed_df.filter(
        reduce(
            or_,
            (
                _may_match(rule, text)
                for rule in RULES
                if rule.strong or rule.role == SECRET
            ),
        )
    )
    matches_by_rule = F.posexplode(
        F.array(*(_extract_matches(rule, text) for rule in RULES))
    ).alias("rule", "matches")
    exploded_df = candidates_df.select(*ROW_KEY, matches_by_rule).select(
        "*", F.posexplode("matches").alias("nth", "match")
    )
    matches_df = exploded_df.select(*ROW_KEY, "rule", "nth", "match.*").distinct()

    end = (
        F.sum(F.col("gap") + F.col("size"))
        .over(Window.partitionBy(*ROW_KEY, "rule").orderBy("nth"))
        .cast("int")
    )
    spans_df = (
        matches_df.withColumn("end", end)
        .filter("ok")
        .withColumn("start", F.col("end") - F.col("size"))
    )
    annotated_df = spans_df.withColumns(
        {
            "role": _lookup_by_rule([rule.role for rule in RULES]),
            "strong": _lookup_by_rule([rule.strong for rule in RULES]),
        }
    )
    cumulative_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    scoped_df = annotated_df.withColumns(
        {
            "scope": F.count_if(F.col("role") == SCOPE_BREAK).over(cumulative_window),
            "reported_until": F.max(
                F.when(F.col("strong"), F.col("end")).otherwise(0)
            ).over(cumulative_window),
        }
    )
    is_strong_or_uncovered = F.col("strong") | (F.col("end") > F.col("reported_until"))
    parts_df = scoped_df.filter((F.col("role") != SCOPE_BREAK) & is_strong_or_uncovered)
    return parts_df.select(*ROW_KEY, "scope", "rule", "role", "strong", "start", "end")


def _find_linked_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair secrets with complementary parts within ``max_distance`` in the same scope, and return both sides.

    The join uses bins of width ``max_distance``, so each part is compared only with nearby parts in its scope.
    """

    def explode_into_bins(df: DataFrame, margin: int, alias: str) -> DataFrame:
        first_bin, last_bin = (
            F.floor(offset / max_distance)
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        part = F.struct(
            "rule",
            "role",
            "start",
            "end",
            _lookup_by_rule([list(r.partners) for r in RULES]).alias("partners"),
        )
        return df.select(
            *ROW_KEY,
            "scope",
            F.explode(F.sequence(first_bin, last_bin)).alias("cell"),
            part.alias(alias),
        )

    secrets_df = explode_into_bins(
        parts_df.filter(F.col("role") == SECRET), max_distance, "secret"
    )
    others_df = explode_into_bins(parts_df.filter(F.col("role") != SECRET), 0, "other")
    secret, other = F.col("secret"), F.col("other")
    distance = F.greatest(secret["start"], other["start"]) - F.least(
        secret["end"], other["end"]
    )
    pairs_df = secrets_df.join(others_df, [*ROW_KEY, "scope", "cell"]).filter(
        distance.between(0, max_distance)
        & F.array_contains(secret["partners"], other["role"])
    )
    linked_parts_df = pairs_df.select(
        *ROW_KEY, secret["start"].alias("credential"), F.inline(F.array(secret, other))
    )
    return linked_parts_df.drop("partners")


def scan_secrets(
    documents: DataFrame, max_distance: int = 300, marker: str = "[SECRET]"
) -> DataFrame:
    """Scan each full text for credential parts using ``RULES``, and redact them.

    Parts are linked if they are at most ``max_distance`` characters apart, with no blank line, section header
    or line of dashes between them. Returns the ``redacted`` text and ``spans`` (kind, start, end, role,
    credential) with code point offsets, ordered by start and then by rule. Linked parts share a ``credential``:
    the start offset of their secret, or of the first if there are several. It is null for an unlinked strong match.

    A null or empty text has no spans and is returned unchanged. Rows with a null or duplicate id are scanned
    independently, and parts are never linked across rows.
    """
    keyed_df = add_row_keys(documents)
    parts_df = materialize(_find_candidate_parts(keyed_df))
    strong_df = parts_df.filter("strong").drop("scope", "strong")
    findings_df = strong_df.unionByName(
        _find_linked_parts(parts_df, max_distance), allowMissingColumns=True
    )
    deduplicated_df = findings_df.groupBy(*ROW_KEY, "start", "rule", "end", "role").agg(
        F.min("credential").alias("credential")
    )

    span = F.struct(
        _lookup_by_rule([rule.kind for rule in RULES]).alias("kind"),
        "start",
        "end",
        "role",
        "credential",
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", span.alias("span")))
    )["span"]
    joined_df = join_on_row_key(
        keyed_df, deduplicated_df.groupBy(*ROW_KEY).agg(sorted_spans.alias("spans"))
    )
    joined_df = joined_df.withColumn("spans", F.coalesce("spans", F.array()))
    return joined_df.select(
        "doc_id",
        "spans",
        redact(F.col("text"), F.col("spans"), marker).alias("redacted"),
        "document",
    )
