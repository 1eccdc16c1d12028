"""Allow and block rules for web addresses, fetched by their rarest token.

Running every rule's regular expression on every address does not scale with
the rule list. Each rule names literal tokens that any address it matches must
contain; the rule is filed under the one of them that is rarest among the
addresses at hand. The tokens of an address then fetch the few rules that can
match, and only those run their expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path. ``literals`` are lower-case
    tokens (letters and digits) that every match contains whole; a rule with
    none is tried on every address. Of several matching rules the one with
    the highest ``priority`` decides, then the smaller pattern."""

    verdict: str
    pattern: str
    literals: tuple[str, ...] = ()
    priority: int = 0
    name: str | None = None


def _tokens_of(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.translate(str.maketrans(UPPER, LOWER)))


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Rule for a host with all its subdomains and the paths starting with ``path``."""
    # The last token of a path that does not end in a separator may go on in the address.
    whole = path if re.search(r"[^A-Za-z0-9]$", path) else re.sub(r"[A-Za-z0-9]+$", "", path)
    literal = re.sub(r"([^A-Za-z0-9])", r"\\\1", host + path)
    return UrlRule(verdict, rf"^([^/]*\.)?{literal}", tuple(_tokens_of(f"{host} {whole}")), len(host + path), host + path)


def word_rule(verdict: str, word: str) -> UrlRule:
    """Rule for addresses whose host has ``word`` as a whole token."""
    return UrlRule(verdict, rf"^([^/]*[^a-z0-9/])?{word}([^a-z0-9]|$)", (word,))


SITE_RULES = (
    site_rule("block", "net"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)
# Hosts of advertising, gambling, adult and bulk-link sites, by words in their names.
UNWANTED_WORDS = (
    "ads", "adserver", "betting", "casino", "clickbait", "escort", "linkfarm", "payday", "pharma", "pills", "poker",
    "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
)
DEFAULT_RULES = SITE_RULES + tuple(word_rule("block", word) for word in UNWANTED_WORDS)


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and the query, fragment or end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every address by the best matching rule.

    Returns one row per input row: ``page_id, host, path, rule, verdict``.
    ``rule`` is the deciding rule's name, null for unnamed rules and where no
    rule matches; then ``default`` is the verdict. Null addresses and those
    without ``://`` have empty host and path. Other input columns are ignored.
    """
    spark = pages.sparkSession
    addresses = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                             url_path(F.col(url_col)).alias("path"))
    listed = spark.range(1).select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("rule_id"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
            F.array(*map(F.lit, r.literals or ("",))).alias("literals"), F.lit(r.priority).alias("priority"),
            F.lit(r.name).cast("string").alias("name"))
        for i, r in enumerate(rules)])).alias("rule")).select("rule.*")
    # The empty token stands for rules without literals; every address has it.
    site = F.concat("host", "path")
    tokens = (
        addresses.groupBy("host", "path").agg(F.count("*").alias("n"))
        .withColumn("token", F.explode(F.array_distinct(F.concat(
            F.array(F.lit("")), F.regexp_extract_all(F.translate(site, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0))))))
    )
    literals = listed.select("rule_id", F.explode("literals").alias("token"))
    frequency = tokens.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.sum("n").alias("n"))
    rarest = (
        literals.join(frequency, "token", "left")
        .groupBy("rule_id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rare"))
    )
    index = listed.join(rarest, "rule_id").select(F.col("rare.token").alias("token"), "verdict", "pattern", "priority", "name")
    matched = (
        tokens.join(index, "token")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.col("priority")).alias("order"), "pattern", "verdict", "name")).alias("best"))
    )
    return addresses.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))


# States host, path, rule and the verdicts that rules decide; others are null.
PAGE_RULES_SQL = r"""
with parts as (
  select page_id, translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
         regexp_extract(coalesce(url, ''), '^(?s:.*?)://[^/?#]*([^?#]*)', 1) as path
  from pages
), rules(site, start, rule, verdict) as (
  values ('net', '/', 'net/', 'block'), ('example.net', '/en/', 'example.net/en/', 'allow'),
         ('example.com', '/de/', 'example.com/de/', 'block'), ('org', '/fr/', 'org/fr/', 'allow')
), fits as (
  select page_id, arg_max(rule, length(rule)) as rule, arg_max(verdict, length(rule)) as verdict
  from parts join rules on (host = site or ends_with(host, '.' || site)) and starts_with(path, start)
  group by page_id
)
select page_id, host, path, rule, verdict from parts left join fits using (page_id)
"""
