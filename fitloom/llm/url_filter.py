"""Allow or block web pages by URL, applying host and path rules first and then a large URL blocklist.

The blocklist may hold billions of URLs, and very few pages match it, so it is summarized in a size-bounded blocked
Bloom filter that is broadcast to every task. A URL sets one bit in each of the eight words of one block, so a probe is
a single lookup. Only pages that match the Bloom filter are shuffled for an exact hash join with the blocklist.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.partitioning import salted_join
from fitloom.llm.text import WHITESPACE
from fitloom.storage import ensure_checkpoint_dir

# A rule is a host followed by a path prefix.
ALLOW_RULES = ("com/", "www.example.com/en/")
BLOCK_RULES = ("example.com/en/", "net/es/", "net/fr/")
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"

BLOOM_BLOCK_WORDS = 8
BITS_PER_URL = 16


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the URL is null or has no ``://``.

    Strips the scheme, userinfo, ``www.``, default port, trailing slashes, fragment and tracking parameters, lowercases
    the host and sorts the remaining query parameters.
    """
    stripped = F.regexp_extract(F.btrim(url, F.lit(WHITESPACE)), r"://([^#]*)", 1)
    host = F.regexp_replace(
        F.lower(F.regexp_extract(stripped, r"^[^/?]*", 0)),
        r"^(.*@)?(www\.)?|\.?(:80|:443)?$",
        "",
    )
    path = F.rtrim(F.regexp_extract(stripped, r"^[^/?]*([^?]*)", 1), F.lit("/"))
    params = F.split(F.regexp_extract(stripped, r"(?s)\?(.*)", 1), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN))
        ),
        "&",
    )
    return F.when(
        url.contains("://"),
        F.rtrim(F.concat(host, path, F.lit("?"), query), F.lit("?")),
    )


def _bloom_bit(url_hash: Column, word_idx: int) -> Column:
    """Return the single-bit mask that a URL sets in the given word of its Bloom filter block."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.hash(url_hash, F.lit(word_idx)).bitwiseAND(63),
    )


def filter_urls(
    pages: DataFrame,
    listed: DataFrame,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` columns, replacing any with the same names.

    A rule matches pages on its host or any subdomain whose path starts with the rule's path. The longest matching rule
    takes precedence, with ties going to the longer host and then to the block rule. A page that matches no rule is
    blocked if its URL equals a ``url`` in the ``listed`` blocklist after canonicalization. A blocklist too large for
    ``max_filter_bytes`` sends more false positives to the join, but does not change the result.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rows are evaluated independently, so
    duplicates are preserved. Null and duplicate blocklist entries have no effect. URLs are compared without
    truncation. An empty blocklist blocks nothing, and empty input gives empty output.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    listed = (
        listed.select(canonicalize_url(F.col("url")).alias("canonical"))
        .distinct()
        .checkpoint()
        .dropna()
    )
    n_blocks = max(
        1,
        min(math.ceil(listed.count() * BITS_PER_URL / 8), max_filter_bytes)
        // (8 * BLOOM_BLOCK_WORDS),
    )
    url_hash = F.xxhash64("canonical")
    block_idx = F.pmod(url_hash, F.lit(n_blocks))
    bloom_filter = listed.groupBy(block_idx.alias("block_no")).agg(
        *(
            F.bit_or(_bloom_bit(url_hash, i)).alias(f"word_{i}")
            for i in range(BLOOM_BLOCK_WORDS)
        )
    )

    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, r"://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    bits_are_set = (
        F.col(f"word_{i}").bitwiseAND(_bloom_bit(url_hash, i)) != 0
        for i in range(BLOOM_BLOCK_WORDS)
    )
    probed = (
        pages.select(
            F.struct("*").alias("page"),
            host.alias("host"),
            F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1).alias("path"),
            canonicalize_url(url).alias("canonical"),
        )
        .withColumn("block_no", block_idx)
        .join(F.broadcast(bloom_filter), "block_no", "left")
        .select(
            "page",
            "host",
            "path",
            "canonical",
            reduce(and_, bits_are_set).eqNullSafe(True).alias("may_be_listed"),
        )
    )
    # Row ids salt the join to spread out skewed URLs. The checkpoint keeps them stable across recomputation.
    candidates = probed.filter(F.col("may_be_listed")).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    blocklist = listed.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    joined = salted_join(
        candidates.checkpoint(), blocklist, ["canonical"], "row_no", "left"
    )
    all_pages = joined.unionByName(
        probed.filter(~F.col("may_be_listed")), allowMissingColumns=True
    )

    verdicts = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    rule_cases = []
    for rule in sorted(verdicts, key=lambda rule: (-len(rule), -rule.find("/"))):
        rule_host, slash, rule_path = rule.partition("/")
        matches = F.concat(F.lit("."), "host").endswith(f".{rule_host}") & F.col(
            "path"
        ).startswith(slash + rule_path)
        rule_cases.append(
            F.when(
                matches,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(verdicts[rule]).alias("verdict")
                ),
            )
        )
    is_listed = F.col("is_listed").isNotNull()
    fallback = F.when(is_listed, "block").otherwise("allow")
    decision = F.coalesce(
        *rule_cases,
        F.struct(F.lit(None).cast("string").alias("rule"), fallback.alias("verdict")),
    )

    page = (
        F.col("page")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", decision["rule"])
        .withField("verdict", decision["verdict"])
        .withField("is_listed", is_listed)
    )
    return all_pages.select(page.alias("page")).select("page.*")


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    listed: DataFrame,
    output_dir: str | None = None,
    allow: Sequence[str] = ALLOW_RULES,
    block: Sequence[str] = BLOCK_RULES,
) -> DataFrame:
    """Return an allow or block verdict for every crawled page, based on the rules and the ``listed`` blocklist."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    verdicts = filter_urls(pages, listed, allow, block).drop("url")
    if output_dir:
        verdicts.write.parquet(f"{output_dir}/url_verdicts")
    return verdicts
