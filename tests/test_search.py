import itertools

import pytest

from reelwright.operators.frames import create_summary_df
from reelwright.operators.stemming import with_stems
from reelwright.plans import search
from tests import plain_stemmer
from tests.support import collect_rows

# Words with their Porter2 stems, covering every step of the algorithm.
EXPECTED_STEMS = """
    consign:consign consigned:consign consigning:consign consignment:consign consistency:consist
    consistently:consist consolation:consol consolatory:consolatori console:consol consoles:consol
    consolidating:consolid consolingly:consol consonant:conson conspicuously:conspicu
    conspiracy:conspiraci conspirators:conspir constable:constabl constancy:constanc
    constant:constant knackeries:knackeri knaves:knave kneeling:kneel knees:knee knell:knell
    knightly:knight knitted:knit knives:knive knocker:knocker knopp:knopp knots:knot
    caresses:caress ties:tie cries:cri tied:tie gas:gas gaps:gap kiwis:kiwi this:this virus:virus
    agreed:agre feed:feed hoping:hope hopping:hop luxuriated:luxuri sing:sing falling:fall
    cry:cri by:by say:say saying:say yearly:year boyish:boyish sayyid:sayyid eyed:eye
    generously:generous communism:communism arsenal:arsenal relational:relat rational:ration
    analogies:analog hopefulness:hope formative:format demonstrative:demonstr adoption:adopt
    onion:onion controlling:control electricity:electr sensibility:sensibl fluently:fluentli
    skies:sky dying:die news:news early:earli innings:inning succeed:succeed succeeded:succeed
    academy:academi battle:battl rockies:rocki astounding:astound ночь:ночь
"""


def test_english_stems(spark):
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    words_df = create_summary_df(spark, [(word,) for word in expected], "word string")
    assert dict(collect_rows(with_stems(words_df, "word", "stem"))) == expected


def test_synthetic_word_stems_match_reference_implementation(spark):
    roots = "b a y ay yy ab hop hopp row fall commun gener geol consol adopt é eye tr".split()
    derivational_suffixes = [
        "",
        "e",
        "y",
        "l",
        "at",
        *plain_stemmer.STEP_2_SUFFIXES,
        *plain_stemmer.STEP_3_SUFFIXES,
        *plain_stemmer.STEP_4_SUFFIXES,
    ]
    inflectional_suffixes = [
        "",
        *"s es ies ied sses us ed eed ing ly edly eedly ingly ness ity".split(),
    ]
    synthetic_words = {
        "".join(parts)
        for parts in itertools.product(
            ["", *roots], derivational_suffixes, inflectional_suffixes
        )
    } - {""}
    words_df = create_summary_df(
        spark, [(word,) for word in synthetic_words], "word string"
    )
    stems = collect_rows(with_stems(words_df.repartition(4), "word", "stem"))
    assert [pair for pair in stems if pair[1] != plain_stemmer.stem(pair[0])] == []


def test_search_vector_counts_stop_word_positions_and_indexes_compounds_and_parts(
    spark, tables
):
    db = tables(
        film=[
            {
                "title": "Amber Weavers",
                "description": "A weaver's half-gilded 1900s, in AMBER",
            },
            {"title": "The"},
        ]
    )
    assert dict(collect_rows(search.derive_stemmed_search_vector(spark, db))) == {
        1: "'1900s':9 'amber':1,11 'gild':8 'half':7 'half-gild':6 'weaver':2,4",
        2: "",
    }


def test_search_vector_does_not_truncate_long_text(spark, tables):
    db = tables(film=[{"title": "Nights", "description": "night " * 20_000}])
    [(_, vector)] = collect_rows(search.derive_stemmed_search_vector(spark, db))
    assert vector == "'night':" + ",".join(map(str, range(1, 20_002)))


def test_stop_words_leave_position_gaps_and_are_configurable(spark, tables):
    db = tables(film=[{"title": "The Vault", "description": "of the vault"}])
    assert collect_rows(search.derive_search_terms(spark, db)) == [(1, "vault", (2, 5))]
    assert search.derive_search_terms(spark, db, stop_words=[]).count() == 3


def test_search_requires_whole_word_match_for_every_term(spark, tables):
    titles = ["Ночь, vault, VAULT", "Ночь vaults", "vault"]
    db = tables(
        film=[{"title": title} for title in titles], inventory=[{}, {}], rental=[{}]
    )
    matches_df = search.search_films(spark, db, terms=["НОЧЬ", "vault", "Vault"])
    assert collect_rows(matches_df) == [(1, titles[0], 3, 1)]
    with pytest.raises(ValueError, match="at least one"):
        search.search_films(spark, db, terms=[])
