r"""Allowing and blocking web pages by lists of rules for their addresses.

A rule is a host and the beginning of a path, such as ``example.com/en/``.  It
fits that host and all its subdomains; ``*`` stands for any characters.  Rules
without ``*`` decide first, the longest that fits wins.  Where none fits, the
patterns with ``*`` decide in the same way, and an address that fits no rule at
all is allowed.  Of equally long rules, a blocking one wins, then the greater text.

Rules are turned into regular expressions, but few of them ever run: each rule
is filed under the one of its literal tokens (letters and digits between other
signs) that is rarest among the addresses, and an address is tested only
against the rules filed under one of its own tokens.  A rule without a whole
token is tested on every address.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z in lower case, and the path what follows up to ``?``, ``#`` or the
end.  Both are empty for a null address or one without ``://``.  Every row
gives one row, rows that repeat an id too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.corpus import read_corpus_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TOKEN = r"[0-9a-z]+"
WHOLE_TOKEN = r"(?<![0-9a-z*])[0-9a-z]+(?![0-9a-z*]|\z)"
# A rule list up to this size is sent to every executor, a larger one is shuffled.
BROADCAST_BYTES = 64 << 20

# The rules of the registered job: sites by host and path, then patterns of addresses that sell or spam.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
    "*-pills.*": "block",
    "spam-*": "block",
    "*casino*": "block",
    "*/wp-login.php*": "block",
}


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """A DataFrame (rule, verdict) of a few rules given as a dictionary; longer lists are read from files."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()])
    return spark.range(1).select(F.inline(rows))


def _tokens(text: Column) -> Column:
    """The distinct tokens of an address, and the empty one, under which rules without a token are filed."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(_lower(text), F.lit(TOKEN), 0)))


def _compiled(rules: DataFrame) -> DataFrame:
    """Each distinct rule with its regular expression, its tokens and its place in the order of rules."""
    host_only = ~F.col("rule").contains("/") & ~F.col("rule").endswith("*")
    literal = F.regexp_replace("rule", r"([\\\[\](){}.+^$|?])", r"\\$1")
    pattern = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(literal, F.lit("*"), F.lit(".*")),
        F.when(host_only, r"(?:/|\z)").otherwise(""),
    )
    text = F.when(host_only, F.concat("rule", F.lit("/"))).otherwise(F.col("rule"))
    tokens = F.array_distinct(F.regexp_extract_all(_lower(text), F.lit(WHOLE_TOKEN), 0))
    return rules.where("rule != '' AND verdict IN ('allow', 'block')").distinct().select(
        pattern.alias("pattern"), F.col("rule").contains("*").alias("wild"),
        F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))).alias("tokens"),
        F.struct(F.char_length("rule").alias("size"), "verdict", "rule").alias("place"),
    )


def _by_rarest_token(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """The compiled ``rules``, each once, with the one of its tokens that fewest ``addresses`` hold."""
    choices = rules.select("*", F.explode("tokens").alias("token")).drop("tokens")
    used = addresses.select(F.explode("tokens").alias("token")).join(choices.select("token").distinct(), "token")
    counts = used.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), "token")
    return choices.join(counts, "token", "left").groupBy("pattern", "wild", "place").agg(
        F.min_by("token", rarity).alias("token"))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path, rule, verdict and pattern for the ``url`` of every row of ``pages`` (page_id, url).

    ``rules`` has the columns rule and verdict ('allow' or 'block'); others
    than these verdicts and empty rules are ignored.  ``rule`` is the deciding
    rule without ``*`` and ``pattern`` the deciding one with it, where no
    other fits; both are null for an address that fits no rule.
    """
    url = F.coalesce("url", F.lit(""))
    addresses = pages.select(
        "page_id", _lower(F.regexp_extract(url, ADDRESS, 1)).alias("host"), F.regexp_extract(url, ADDRESS, 2).alias("path")
    ).withColumn("address", F.concat("host", "path"))
    tokens = addresses.select(_tokens(F.col("address")).alias("tokens"))
    compiled = _compiled(rules)
    index = _by_rarest_token(compiled, tokens)
    size = compiled.agg(F.sum(F.octet_length("pattern") + 2 * F.octet_length("place.rule") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        index = F.broadcast(index)
    rows = addresses.withColumn("row", F.monotonically_increasing_id())
    fits = F.regexp_like("address", "pattern")
    # Grouping by row keeps a host that most addresses share in as many groups as it has rows.
    best = rows.withColumn("token", F.explode(_tokens(F.col("address")))).join(index, "token", "left").groupBy(
        "row", "page_id", "host", "path"
    ).agg(
        F.max(F.when(fits & ~F.col("wild"), F.col("place"))).alias("site"),
        F.max(F.when(fits & F.col("wild"), F.col("place"))).alias("wild"),
    )
    return best.select(
        "page_id", "host", "path", F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", "wild.verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("site").isNull(), F.col("wild.rule")).alias("pattern"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's address judged by ``PAGE_RULES``."""
    return judge(read_corpus_table(spark, data_dir, "pages"), rule_table(spark, PAGE_RULES))


# The same verdicts stated in SQL: every rule is tested on every address.
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS row, page_id,
           CASE WHEN contains(url, '://') THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest
    FROM pages
), cut AS (
    SELECT row, page_id, regexp_extract(rest, '^[^/?#]*') AS raw_host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), addresses AS (
    SELECT row, page_id, path,
           translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM cut
), sites (host_end, path_start, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), patterns (pattern, regex) AS (
    VALUES ('*-pills.*', '-pills[.]'), ('spam-*', '^([^/]*[.])?spam-'), ('*casino*', 'casino'),
           ('*/wp-login.php*', '/wp-login[.]php')
), deciding AS (
    SELECT row, arg_max(host_end || path_start, length(host_end || path_start)) AS rule,
           arg_max(verdict, length(host_end || path_start)) AS verdict
    FROM addresses JOIN sites
      ON (host = host_end OR ends_with(host, '.' || host_end)) AND starts_with(path, path_start)
    GROUP BY row
), wild AS (
    SELECT row, arg_max(pattern, length(pattern)) AS pattern
    FROM addresses JOIN patterns ON regexp_matches(host || path, regex) GROUP BY row
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN pattern IS NOT NULL THEN 'block' END, 'allow') AS verdict,
       CASE WHEN rule IS NULL THEN pattern END AS pattern
FROM addresses LEFT JOIN deciding USING (row) LEFT JOIN wild USING (row)
"""
