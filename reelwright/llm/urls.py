"""Classify URLs against an arbitrarily large list of allow and block rules using only equi-joins.

A rule consists of a host, which also matches its subdomains, and a path prefix. Rather than
testing every rule against every URL, each URL is expanded into the lookup keys (host suffix plus
path prefix) that a rule could equal. The keys are joined to the rules on the first four bytes of
their SHA-256 digests, and each candidate match is verified against the full digest. Only built-in
Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from reelwright.llm.columns import ascii_lower, column
from reelwright.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Rule sets up to this size are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_RULE = 100
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_digits: int = 8,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` (if any) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A URL's host extends from the
    first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; its path extends from
    there to the next ``?`` or ``#``. The longest matching rule takes precedence, with ties broken
    by the longer host and then by block over allow. Unmatched URLs get the ``default`` verdict.
    The join key is the first ``prefix_digits`` hex digits of the digest.

    Null URLs and URLs without ``://`` have an empty host and path and match no rule. A null rule
    path is treated as empty, rules without a host or verdict are ignored, and verdicts other than
    ``allow`` and ``block`` raise ``ValueError``. The output is deduplicated on id, host and path.
    Extra input columns are ignored.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isNotNull())

    # Expand URLs only at host depths and path lengths used by a rule, to bound the fan-out per URL.
    host_depths, path_lengths, estimated_bytes, invalid_verdict = rules.agg(
        collect_set(size(_split_host_labels(col("host")))),
        collect_set(F.length("path")),
        F.sum(octet_length(concat("host", "path")) + _BYTES_PER_RULE),
        F.max(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))),
    ).first()
    if invalid_verdict is not None or default not in (ALLOW, BLOCK):
        raise ValueError(
            f"A verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict or default!r}"
        )

    def build_join_key(digest_column: str) -> Column:
        return conv(left(F.hex(digest_column), lit(prefix_digits)), 16, 10).cast("long")

    precedence = struct(
        F.length(concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        concat("host", "path").alias("rule"),
    )
    hashed_rules = rules.select(
        _hash_host_and_path(col("host"), col("path")).alias("listed"),
        precedence.alias("precedence"),
    ).withColumn("prefix", build_join_key("listed"))
    urls = pages.select(column(id_column).alias("id"), column(url_column).alias("url"))
    lookup_keys = _build_lookup_keys(urls, host_depths, path_lengths).withColumn(
        "prefix", build_join_key("digest")
    )
    if (estimated_bytes or 0) <= broadcast_bytes:
        candidates = lookup_keys.join(broadcast(hashed_rules), "prefix", "left")
    else:
        candidates = salted_join(lookup_keys, hashed_rules.distinct(), "prefix", "left")

    best_match = F.max(when(col("digest") == col("listed"), col("precedence")))
    return candidates.groupBy(col("id").alias(id_column), "host", "path").agg(
        best_match["rule"].alias("rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict"),
    )


def _build_lookup_keys(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one ``digest`` per combination of host suffix and path prefix.

    ``host_depths`` are suffix lengths in labels and ``path_lengths`` are prefix lengths in
    characters. A shorter host or path is used in full, so every URL has at least one lookup key.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    suffixes = transform(
        lit(sorted(host_depths) or [1]),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(
        lit(sorted(path_lengths) or [0]), lambda length: left("path", length)
    )
    return (
        urls.select("id", ascii_lower(host).alias("host"), path.alias("path"))
        .withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("start", explode(array_distinct(prefixes)))
        .select(
            "id",
            "host",
            "path",
            _hash_host_and_path(col("suffix"), col("start")).alias("digest"),
        )
    )


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _hash_host_and_path(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of host and path, delimited by ``#``, which no host contains."""
    return unhex(sha2(concat(host, lit("#"), path), 256))
