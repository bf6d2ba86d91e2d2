"""Allow or block URLs by pattern rules, using only DataFrame operations.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
its rarest literal token, the one found in the fewest URLs. Joining a URL's tokens to this inverted
index yields a few candidate rules, and only their regular expressions are evaluated.

A pattern is a host and a path, such as ``example.org/news/``:

* The host matches itself and its subdomains, ignoring ASCII case. An empty host matches any host.
* The path, from the first ``/``, must be a prefix of the URL's path. If omitted, any path matches.
* ``*`` matches any sequence of characters within the host or within the path.
* A trailing ``$`` anchors the pattern to the end of the URL's path.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from lintel.llm.tables import restore_input_columns, nest_input_columns
from lintel.operators.lookup import Lookup, salted_join
from lintel.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[\p{L}\p{N}]+"

# A pattern token is guaranteed to be a whole URL token only if it is not adjacent to a wildcard.
_WHOLE_TOKEN = r"(?<![\p{L}\p{N}*])[\p{L}\p{N}]++(?!\*)"

# Added to every URL's tokens. Rules with no whole token use it as their index key.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Append the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    ``rules`` can be any size and has the columns ``pattern`` and ``action`` (``allow`` or
    ``block``). The longest matching pattern takes precedence. Ties go to ``block``, then to the
    first pattern in code point order. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from
    there to ``?`` or ``#``, with no length limit. Both are empty if the URL is null or has no
    ``://``. Rules with a null or empty pattern or a null action are ignored, and an unknown action
    raises an error. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with the four output names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )
    url = coalesce("url", lit(""))
    parsed_df = nest_input_columns(
        pages,
        host=_lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
    ).withColumn("address", concat("host", "path"))

    addresses = checkpoint(parsed_df.select("address").distinct())
    matches_df = find_candidate_rules(addresses, rules).filter(
        regexp_like("address", "expression")
    )
    precedence = struct(-length("pattern"), col("action") == ALLOW, "pattern", "action")
    best_match_df = matches_df.groupBy("address").agg(F.min(precedence).alias("first"))

    verdicts_df = salted_join(
        parsed_df, best_match_df, ["address"], "left"
    ).withColumns(
        {
            "rule": col("first.pattern"),
            "verdict": coalesce("first.action", lit(default)),
        }
    )
    return restore_input_columns(verdicts_df, "host", "path", "rule", "verdict")


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` (host and path) to the rules indexed by any of its tokens."""
    address_tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN), 0))
    address_tokens_df = addresses.withColumn(
        "token", explode(array_append(address_tokens, _CATCH_ALL_TOKEN))
    )

    rule_tokens_df = _compile_rules(rules)
    token_lookup = Lookup.of(rule_tokens_df.select("token").distinct(), ["token"])
    token_counts_df = (
        token_lookup.attach(address_tokens_df, "inner")
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    token_sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    rule_index_df = (
        rule_tokens_df.join(token_counts_df, "token", "left")
        .groupBy("pattern", "action", "expression")
        .agg(min_by("token", token_sort_key).alias("token"))
    )
    return Lookup.of(rule_index_df, ["token"]).attach(address_tokens_df, "inner")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a regex ``expression``, with one row per candidate index ``token``."""
    pattern = col("pattern")
    action = col("action")
    body = regexp_replace(pattern, r"\$\z", "")
    host = _lower_ascii(regexp_extract(body, "^[^/]*", 0))
    path = regexp_replace(body, "^[^/]*", "")
    is_anchored = pattern.endswith("$")

    regex = concat(
        lit("(?s)^"),
        when(host == "", "[^/]*").otherwise(
            concat(lit(r"(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"))
        ),
        _wildcard_to_regex(path, ".*"),
        when(is_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise(""),
    )
    # An unanchored path is a prefix match, so treat it as ending in a wildcard.
    glob_pattern = concat(
        host, path, when(is_anchored | (path == ""), "").otherwise("*")
    )
    tokens = regexp_extract_all(glob_pattern, lit(_WHOLE_TOKEN), 0)
    unknown_action_error = raise_error(
        concat(lit("a rule has the unknown action "), action)
    )
    return (
        rules.filter((pattern != "") & action.isNotNull())
        .select(
            pattern,
            when(action.isin(ALLOW, BLOCK), action)
            .otherwise(unknown_action_error)
            .alias("action"),
            regex.alias("expression"),
            explode_outer(tokens).alias("token"),
        )
        .fillna({"token": _CATCH_ALL_TOKEN})
    )


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
