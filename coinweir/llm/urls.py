"""Allow or block URLs using host and path rules. No Python runs on the executors."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.llm.columns import pack_row_struct, lower_ascii
from coinweir.operators.joins import lookup_join
from coinweir.workspace import stage

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (``verdict``, ``host``, ``path``). Read long lists from files instead."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.sql("SELECT 1").select(
        F.inline(
            rule_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group_index
    )


def _explode_truncations(truncate_expr: str, sizes: list[int]) -> Column:
    return F.expr(
        f"explode(array_distinct(transform(array({', '.join(map(str, sizes))})::array<int>, size -> {truncate_expr})))"
    )


def _with_digest(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    # Hosts never contain a question mark, so it is an unambiguous separator.
    digest_df = df.withColumn(
        "digest", F.sha2(F.concat_ws("?", host_col, path_col), 256)
    )
    hash_prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast(
        "bigint"
    )
    return digest_df.withColumn("hash_prefix", hash_prefix)


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter(F.col("verdict").isin(*VERDICTS) & (F.col("host") != ""))
    deduped_rules = valid_rules.groupBy(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).agg(F.max("verdict").alias("verdict"))
    return _with_digest(deduped_rules, "host", "path", prefix_bytes).select(
        "hash_prefix",
        F.col("digest").alias("rule_digest"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.array_size(F.split("host", r"\.")).alias("host_labels"),
        F.length("path").alias("path_length"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule takes precedence, then the longer host, then ``block``. If none matches,
    ``rule`` is null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose
    host and path are empty. Rules without a host or a valid verdict are ignored, a null rule path matches
    every path, and duplicate pages are preserved.

    Each URL is expanded into host suffixes and path prefixes, only at the lengths that occur in the rules.
    These are equi-joined to the rules on the first ``prefix_bytes`` of their SHA-256, and each match is
    verified against the full digest, so the cost per URL doesn't grow with the number of rules. URLs that no
    rule could distinguish are deduplicated before expansion, which reduces skew from hot hosts.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be allow or block, and a hash prefix 1 to 7 bytes long."
        )
    hashed_rules = stage(_hash_rules(rules, prefix_bytes), "url-rules")
    label_counts, path_lengths = hashed_rules.agg(
        F.collect_set("host_labels"), F.collect_set("path_length")
    ).first()

    row_struct = pack_row_struct(pages, "host", "path", "rule", "verdict")
    parsed = pages.select(
        row_struct,
        lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    ).withColumns(
        {
            "host_end": F.substring_index("host", ".", -max(label_counts, default=0)),
            "path_start": F.substring("path", 1, max(path_lengths, default=0)),
        }
    )

    join_keys = ["host_end", "path_start"]
    candidates = (
        parsed.select(*join_keys)
        .distinct()
        .withColumn(
            "host_suffix",
            _explode_truncations("substring_index(host_end, '.', -size)", label_counts),
        )
        .withColumn(
            "path_prefix", _explode_truncations("left(path_start, size)", path_lengths)
        )
    )
    matches = lookup_join(
        _with_digest(candidates, "host_suffix", "path_prefix", prefix_bytes),
        hashed_rules,
        ["hash_prefix"],
    )
    precedence = F.struct(F.length("rule"), "host_labels", "verdict", "rule")
    best_matches = (
        matches.filter("digest = rule_digest")
        .groupBy(*join_keys)
        .agg(F.max(precedence).alias("best"))
    )
    verdicts = stage(
        best_matches.select(*join_keys, "best.rule", "best.verdict"), "url-verdicts"
    )
    return lookup_join(parsed, verdicts, join_keys, "left").select(
        "row.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
