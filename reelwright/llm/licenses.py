"""Detect licence statements in text with ordered signature rules, using only Spark built-ins.

Text is normalised to words, so matching ignores case, punctuation and line breaks. Joining the
words to the rule keywords prefilters the regular expressions to the few that could match, which for
most texts is none. A match contained in another match of equal or higher priority is then
suppressed: "lesser general public license" does not also count as "general public license".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode_outer,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from reelwright.llm.columns import ascii_lower, column
from reelwright.llm.license_rules import LICENSE_RULES, LicenseRule
from reelwright.operators.frames import create_summary_df

_SEPARATOR_CHARS = r"\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F"

# Matches any word separator that is not already a single space.
_SEPARATOR_PATTERN = f"[{_SEPARATOR_CHARS} ]{{2,}}+|[{_SEPARATOR_CHARS}]"

_RULE_SCHEMA = (
    "rule int, label string, keyword string, pattern string, priority int, confidence double,"
    " base boolean"
)
_DOCUMENT_KEY = ("id", "text_hash")


def detect_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per rule match, with the document id, ``label``, ``confidence`` and rule index.

    ``start_word`` and ``end_word`` give the span (zero-based, end exclusive). A match is
    ``suppressed`` if a longer match of equal or higher priority contains it, or if a match with the
    same span has a higher priority or, on a tie, an earlier rule. A null label marks a rule used
    only for suppression.
    """
    matches_df = _find_rule_matches(docs, rules, id_column, text_column)
    return matches_df.filter(col("start_word").isNotNull()).select(
        col("id").alias(id_column),
        *("label", "confidence", "rule", "start_word", "end_word", "suppressed"),
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document summarising its ``detect_licenses`` matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased;
    ``n_words`` counts them. ``n_base`` counts base-phrase matches, including suppressed ones;
    ``first_word`` and ``last_word`` are their first and last start positions, or null, and
    ``base_labels`` lists their labels. ``labels`` adds the labels of all unsuppressed matches, and
    ``score`` is the highest unsuppressed confidence, or 0. Labels are sorted and comma-separated.

    Null text is treated as empty. Rows are deduplicated by id and text. Other columns are ignored.
    """
    is_base = col("base") & col("start_word").isNotNull()
    is_unsuppressed = col("start_word").isNotNull() & ~col("suppressed")

    def collect_labels(condition: Column) -> Column:
        return array_join(array_sort(collect_set(when(condition, col("label")))), ",")

    return (
        _find_rule_matches(docs, rules, id_column, text_column)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start_word"))).alias("first_word"),
            F.max(when(is_base, col("start_word"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_unsuppressed).alias("labels"),
            F.max(when(is_unsuppressed, col("confidence")).otherwise(0.0)).alias(
                "score"
            ),
        )
        .drop("text_hash")
        .withColumnRenamed("id", id_column)
    )


def _find_rule_matches(
    docs: DataFrame, rules: Sequence[LicenseRule], id_column: str, text_column: str
) -> DataFrame:
    """Return all matches, plus rows with a null ``start_word`` that preserve unmatched documents.

    Text is never shuffled. The only shuffle, by document, carries a few small fields per match.
    """
    rules_df = create_summary_df(
        docs.sparkSession,
        [
            (rule_index, *rule._replace(pattern=_build_whole_word_pattern(rule)))
            for rule_index, rule in enumerate(rules)
        ],
        _RULE_SCHEMA,
    )
    matches_df = (
        _explode_keywords(
            docs, sorted({rule.keyword for rule in rules}), id_column, text_column
        )
        .join(broadcast(rules_df), "keyword", "left")
        .select("*", posexplode_outer(_get_match_spans(col("words"), col("pattern"))))
        .select(
            *_DOCUMENT_KEY,
            "n_words",
            *rules_df.drop("keyword", "pattern").columns,
            "pos",
            "col.*",
        )
        .repartition(*_DOCUMENT_KEY)
        .distinct()
    )
    cumulative_window = Window.partitionBy(*_DOCUMENT_KEY, "rule").orderBy("pos")
    end_word = F.sum(col("skipped") + col("length")).over(cumulative_window)
    spans_df = matches_df.withColumns(
        {"start_word": end_word - col("length"), "end_word": end_word}
    )
    return spans_df.withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in rules})
    )


def _explode_keywords(
    docs: DataFrame, keywords: list[str], id_column: str, text_column: str
) -> DataFrame:
    """Return one row per ``keyword`` in each text, or one row with a null keyword if it has none.

    ``words`` holds the normalised text, with a space before every word.
    """
    text = coalesce(column(text_column).cast("string"), lit(""))
    words = rtrim(
        regexp_replace(ascii_lower(concat(lit(" "), text)), _SEPARATOR_PATTERN, " ")
    )
    tokens = col("pieces")
    return (
        docs.select(
            column(id_column).alias("id"),
            xxhash64(text).alias("text_hash"),
            words.alias("words"),
        )
        .withColumn("pieces", split("words", " "))
        .select(
            *_DOCUMENT_KEY,
            "words",
            (size(tokens) - 1).cast("long").alias("n_words"),
            array_intersect(tokens, lit(keywords).cast("array<string>")).alias(
                "keywords"
            ),
        )
        .withColumn("keyword", explode_outer("keywords"))
    )


def _build_whole_word_pattern(rule: LicenseRule) -> str:
    return f" (?:{rule.pattern})(?![^ ])"


def _get_match_spans(words: Column, pattern: Column) -> Column:
    """Return each match's ``length`` in words and the words ``skipped`` since the previous match."""

    def count_words(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(" ")))

    spans = zip_with(
        split(words, pattern),
        regexp_extract_all(words, pattern, 0),
        lambda gap, match: struct(
            count_words(gap).alias("skipped"), count_words(match).alias("length")
        ),
    )
    return F.filter(spans, lambda span: span["length"].isNotNull())


def _is_suppressed(priorities: set[int]) -> Column:
    """Return whether a preceding match of equal or higher priority contains this match.

    A running maximum of ``end_word`` over a window avoids a self-join of all match pairs.
    """
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start_word", desc("end_word"), desc("priority"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suppressed = lit(False)
    for priority in sorted(priorities):
        max_end_word = F.max(when(col("priority") >= priority, col("end_word"))).over(
            preceding_window
        )
        suppressed |= (col("priority") == priority) & (max_end_word >= col("end_word"))
    return suppressed.eqNullSafe(True)
