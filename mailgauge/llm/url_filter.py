"""URL classification with allow and block rules, using only built-in DataFrame functions.

Testing every rule against every URL does not scale to large blocklists. Instead, each rule is indexed by one *token*,
an alphanumeric run that every matching URL must contain, choosing the rule's token that is rarest among the URLs.
URLs are joined to this inverted index on their own tokens, and only the candidate rules' regexes are evaluated.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.llm.frames import SALTS, column, with_result_columns
from mailgauge.operators.lookup import Lookup
from mailgauge.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# Skip rule tokens next to a wildcard or at the end of a path prefix, as they may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. It is the index key for rules that have no token of their own.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules. Read long lists from a file instead."""
    rule_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    exploded = spark.range(0, 1, numPartitions=1).select(
        F.explode(rule_array).alias("rule")
    )
    return exploded.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(
        F.array_prepend(F.regexp_extract_all(text, F.lit(pattern), 0), _CATCH_ALL_TOKEN)
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and compile them to regexes, returning one row per rule and candidate index token."""
    host = _lower_ascii(F.coalesce(F.nullif("host", F.lit("")), F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    is_valid = F.col("verdict").isin("allow", "block") & path.rlike(r"^(/|\z)")
    error = F.raise_error(
        "A URL rule needs the verdict allow or block, and a path that is empty or starts with /."
    )
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    delimited_rule = F.concat(host, F.when(path == "", "/").otherwise(path))
    return rules.select(
        F.concat(host, path).alias("rule"),
        F.when(is_valid, F.col("verdict")).otherwise(error).alias("verdict"),
        regex.alias("regex"),
        F.explode(_extract_tokens(delimited_rule, _WHOLE_TOKEN)).alias("token"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> Lookup:
    """Index each distinct rule and its ``regex`` by the rule's least frequent ``token`` in ``url_tokens``."""
    rule_tokens = Lookup.of(materialize(_compile_rules(rules)), "token")
    distinct_tokens = Lookup(
        rule_tokens.table.select("token").distinct(), ["token"], rule_tokens.small
    )
    token_counts = (
        distinct_tokens.attach(url_tokens, how="left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("uses"))
    )
    sort_key = F.struct(
        F.col("token") == _CATCH_ALL_TOKEN, F.coalesce("uses", F.lit(0)), "token"
    )
    with_counts = Lookup(token_counts, ["token"], rule_tokens.small).attach(
        rule_tokens.table
    )
    index = with_counts.groupBy("rule", "verdict", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )
    return Lookup(materialize(index), ["token"], rule_tokens.small)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its URL, or the default if none matches.

    Rules have a ``verdict``, a ``host`` and a ``path``, with ``*`` as a wildcard. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. A missing host matches every host, and a missing path
    matches every path. Ties on length go to block rules, then to the last rule in lexicographic order.

    Returns one row per input row with its id, the ``carry`` columns, ``host`` (from the first ``://`` up to ``/``,
    ``?`` or ``#``, ASCII-lowercased), ``path`` (from there up to ``?`` or ``#``), ``rule`` and ``verdict``.

    - A URL that is null, empty or missing ``://`` has an empty host and path. Long URLs are not truncated.
    - Duplicate rows and rows with duplicate or null ids are all classified. Rules are deduplicated.
    - Empty input returns an empty result. Other columns are ignored, regardless of their names.
    """
    url = F.coalesce(column(url_column), F.lit(""))
    parsed = pages.select(
        F.struct(*map(column, dict.fromkeys([id_column, *carry]))).alias("row"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        # Salt the join key to avoid skew when many pages share a host and path.
        F.pmod(F.hash(column(id_column)), F.lit(SALTS)).alias("salt"),
    )
    host_path = F.concat("host", "path")
    tokens = parsed.withColumn("token", F.explode(_extract_tokens(host_path, _TOKEN)))
    candidates = build_rule_index(rules, tokens.select("token")).attach(
        tokens, how="inner"
    )
    longest_rule = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    best_matches = (
        candidates.filter(F.rlike(host_path, "regex"))
        .groupBy("host", "path", "salt")
        .agg(longest_rule)
    )
    return with_result_columns(
        parsed.join(best_matches, ["host", "path", "salt"], "left"),
        "host",
        "path",
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )
