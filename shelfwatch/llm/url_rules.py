"""Allow and block rules for URLs, looked up by their rarest token.

A rule names a host and the start of a path, like ``example.net/en/``.  It becomes a
regular expression that also fits subdomains.  Each rule is filed under that one of
its literal tokens that the fewest URLs have, so a URL's own tokens fetch the few
rules that can fit, and only those expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters that differ only in case; other letters are left as they are.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_row(verdict: str, rule: str) -> tuple[str, str, str, list[str]]:
    """Verdict, text, expression and literal tokens of a rule; a last path part without ``/`` may go on in the URL, so it is no token."""
    host, slash, path = rule.partition("/")
    tokens = [x for x in [*host.lower().split("."), *path.split("/")[:-1]] if x]
    return verdict, rule, rf"(?s)^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tokens or [""]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on every URL: ``page_id, host, path, rule, verdict``.

    ``rules`` holds ``(verdict, rule)`` pairs.  The longest rule that fits wins, and of
    equally long ones the first by code point; a URL that no rule fits gets ``default``
    and a null rule.  A null URL, or one without ``://``, has an empty host and path.
    Every row gets one result, repeated rows too; other columns are ignored.
    """
    spark = pages.sparkSession
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # The empty token fetches rules without a literal part.
    words = F.array_distinct(F.concat(F.split("host", r"\."), F.split("path", "/"), F.array(F.lit(""))))
    tokens = urls.withColumn("token", F.explode(words))
    filed = spark.createDataFrame([rule_row(*r) for r in rules], "verdict string, rule string, expression string, tokens array<string>")
    listed = filed.select("rule", F.explode("tokens").alias("token"))
    seen = tokens.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = listed.join(seen, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("least"))
    index = filed.join(rarest, "rule").select("verdict", "rule", "expression", F.col("least.token").alias("token"))
    fits = F.expr("regexp_like(concat(host, path), expression)")
    fetched = tokens.join(index, "token", "left").withColumn("fit", F.when(fits, F.struct((-F.length("rule")).alias("size"), "rule", "verdict")))
    judged = fetched.groupBy("row", "key", "host", "path").agg(F.min("fit").alias("fit"))
    return judged.select(F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
