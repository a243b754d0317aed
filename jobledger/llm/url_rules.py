"""URL allow and block rules by hashed host-suffix and path-prefix expressions, in SQL functions.

A rule is a host and a path.  Every URL is expanded into the expressions that a fitting rule
could have, joined with the rules on a short hash, and confirmed by the full one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 8  # hexadecimal digits of the digest that are joined on


def _host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(url.contains("://"), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, "^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains
    where the URL's path starts with the rule's; the longest fitting rule wins, then the one
    with the longest host, then block over allow.  Without one, ``rule`` is null and the verdict
    ``default``.  Null URLs and those without ``://`` have an empty host and path.  Each
    distinct address is judged once, however many pages share it.  Rules with a null are void.
    """
    host, path = _host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("rule_verdict")).dropna()
    rules = rules.withColumn("digest", F.sha2(F.concat_ws("/", "rule_host", _folder(F.col("rule_path"))), 256))
    # No rule can have an expression with more parts than the longest one.
    depth = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("labels"),
                      F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(0)).alias("folders")).first()

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, depth.labels)))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    folders = F.split(_folder(F.col("path")), "/")
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(folders), F.lit(max(1, depth.folders)))),
                        lambda n: F.when(n == 1, "").otherwise(F.concat(F.array_join(F.slice(folders, 1, n - 1), "/"), F.lit("/"))))
    expressions = (judged.select("host", "path").distinct()
                   .withColumn("at", F.explode(hosts)).withColumn("below", F.explode(paths))
                   .withColumn("expression", F.sha2(F.concat_ws("/", "at", "below"), 256)).drop("at", "below"))
    short = F.substring("digest", 1, PREFIX)
    fitting = (expressions.withColumn("short", F.substring("expression", 1, PREFIX))
               .join(rules.withColumn("short", short), "short")
               .where((F.col("expression") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))))
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(name).alias("size"), F.length("rule_host").alias("part"),
                          F.col("rule_verdict").alias("verdict"), name.alias("rule")))
    decided = fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")
    return (judged.join(decided, ["host", "path"], "left")
            .select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
