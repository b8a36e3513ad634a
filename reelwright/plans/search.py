"""Full-text indexing and search over film titles and descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelwright.functions.text import WORD_PATTERN, unicode_lower, words
from reelwright.operators.stemming import with_stems
from reelwright.plans.stock import film_in_stock
from reelwright.runtime import scratch_table, get_shuffle_partitions
from reelwright.sources.tables import Source, open_tables

# Words that are too common in the catalogue to be useful search terms.
STOP_WORDS = tuple(
    "a an and at by for in is it not of on or over s the to when with".split()
)

# The English stop words of PostgreSQL's full-text search.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now
    """.split())

_FILMS_PER_BLOCK = 50_000
_BLOCKS_PER_PARTITION = 4


def derive_search_terms(
    spark: SparkSession, source: Source, *, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return one row per film and term, with the term's 1-based positions.

    Stop words are removed but still count towards positions.
    """
    films = open_tables(spark, source)["film"]
    terms = _explode_terms_with_positions(
        films.repartition("film_id"), words(_film_text()), stop_words
    )
    return _collect_term_positions(terms.withColumnRenamed("word", "term"), "film_id")


def derive_stemmed_search_vector(spark: SparkSession, source: Source) -> DataFrame:
    """Build each film's ``fulltext`` in PostgreSQL tsvector format: ``'amber':1,9 'weaver':4``.

    Words are reduced to their English stems unless they contain a digit. A hyphenated word is
    emitted whole, followed by its parts. URLs and decimal numbers are tokenised as plain words.

    Stemming is expensive, so films are hash-partitioned into blocks and each distinct word is
    stemmed once per block. Only the film text is shuffled, so frequent words do not cause skew.
    """
    films = open_tables(spark, source)["film"]
    compound_words = words(_film_text(), f"{WORD_PATTERN}(?:-{WORD_PATTERN})*+")
    tokens = flatten(transform(compound_words, _expand_hyphenated))
    num_partitions = get_shuffle_partitions(spark)
    num_blocks = max(
        _BLOCKS_PER_PARTITION * num_partitions, films.count() // _FILMS_PER_BLOCK
    )
    films_with_block = films.withColumn(
        "block", pmod(F.hash("film_id"), lit(num_blocks))
    )
    vocabulary = (
        _explode_terms_with_positions(
            films_with_block.repartition(num_partitions, "block"),
            tokens,
            ENGLISH_STOP_WORDS,
        )
        .groupBy("block", "word")
        .agg(collect_list(struct("film_id", "position")).alias("places"))
    )
    term = when(col("word").rlike(r"\p{Nd}"), col("word")).otherwise(col("stem"))
    stemmed = with_stems(vocabulary, "word", "stem").withColumn("term", term)
    terms = stemmed.select("block", "term", inline("places"))

    positions = array_join(col("positions").cast("array<string>"), ",")
    vector_entry = concat(lit("'"), "term", lit("':"), positions)
    vectors = (
        _collect_term_positions(terms, "block", "film_id")
        .groupBy("block", "film_id")
        .agg(array_join(sort_array(collect_list(vector_entry)), " ").alias("fulltext"))
        .drop("block")
    )
    return (
        films.select("film_id")
        .join(vectors, "film_id", "left")
        .fillna({"fulltext": ""})
    )


def search_films(
    spark: SparkSession, source: Source, *, terms: Sequence[str] = ("vault", "night")
) -> DataFrame:
    """Return films containing all ``terms`` as whole words, with ``hits`` and copies in stock."""
    if not terms:
        raise ValueError("Give at least one search term")
    db = open_tables(spark, source)
    query_terms = sorted({term.lower() for term in terms})
    films = db["film"]
    # Prefilter by substring to avoid tokenising most films.
    for term in query_terms:
        films = films.filter(unicode_lower(_film_text()).contains(term))
    matched_tokens = F.filter(words(_film_text()), lambda word: word.isin(query_terms))
    matches = scratch_table(
        films.filter(size(array_distinct(matched_tokens)) == len(query_terms)).select(
            "film_id", "title", size(matched_tokens).cast("long").alias("hits")
        )
    )
    copies = db["inventory"].join(matches, "film_id", "left_semi")
    in_stock_copies = film_in_stock(
        spark, {"inventory": copies, "rental": db["rental"]}
    )
    stock_counts = in_stock_copies.groupBy("film_id").agg(
        count("*").alias("copies_in_stock")
    )
    return matches.join(stock_counts, "film_id", "left").fillna({"copies_in_stock": 0})


def _film_text() -> Column:
    return concat_ws(" ", "title", "description")


def _expand_hyphenated(word: Column) -> Column:
    whole_word = array(word)
    return when(word.contains("-"), concat(whole_word, split(word, "-"))).otherwise(
        whole_word
    )


def _explode_terms_with_positions(
    films: DataFrame, tokens: Column, stop_words: Sequence[str]
) -> DataFrame:
    """Explode ``tokens`` into one row per word with its 1-based position, dropping stop words.

    Repartition ``films`` before calling this to avoid shuffling the much larger exploded output.
    """
    return (
        films.select("*", posexplode(tokens).alias("index", "word"))
        .filter(~col("word").isin(list(stop_words)))
        .withColumn("position", col("index") + 1)
    )


def _collect_term_positions(terms: DataFrame, *group_cols: str) -> DataFrame:
    positions = sort_array(collect_list("position")).alias("positions")
    return terms.groupBy(*group_cols, "term").agg(positions)
