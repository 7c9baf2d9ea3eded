"""Tests for cleaning, tokenization, stemming and hashing. All texts and addresses are synthetic."""

from functools import reduce
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.functions import cleaning, porter, terms, tokens
from moodmill.functions.hashing import term_hash
from moodmill.operators.experiments import preprocessing_comparison
from moodmill.operators.features import filter_labelled
from moodmill.operators.stop_list import StopList
from moodmill.plans import experiments_sql, shared_sql, text, text_sql
from moodmill.sources.tables import read_table, read_tweets

WORKED_EXAMPLES = [
    ("RT @bob: Loving #Spark http://t.example/x1 !!", "Loving Spark", "love spark"),
    ("START the PARTY", "STA the PAY", "sta the pay"),
    ("see you at 10:30pm on the 3rd", "see you on the rd", "see you on the rd"),
    ("I can't go", "can go", "can go"),
    ("café naïve", "caf na ve", "caf na ve"),
    ("mail a.b@example.com", "mail com", "mail com"),
    ("gr8 b4 snake_case", "gr snake_case", "gr snake_cas"),
    ("www.site.org HTTP://X.CO", "www site org HTTP CO", "www site org http co"),
    ("&quot;hi&quot;", "quot hi quot", "quot hi quot"),
    ("good#bad BAR#TS AR1T", "goodbad BAS ART", "goodbad ba art"),
    ("gonna learn English", "gonna learn English", "gon na learn english"),
    ("@a 123 :)", "", ""),
]

STEMMING_CASES = """
    caresses caress, ponies poni, cats cat, feed feed, agreed agre, motoring motor, sing sing,
    conflated conflat, hopping hop, falling fall, filing file, happy happi, relational relat,
    rational ration, generalizations gener, oscillators oscil, controlling control, adoption adopt,
    dying die, skies sky, ties tie, tied tie, cried cri, news news, pay pay, is is, owed owe,
    innings inning, hopefully hope, geology geolog, possibly possibl, conditionally condit"""

TEXT_FRAGMENTS = [
    *"@#: \t\n\x1c_.7aAmRTé😩",
    "http",
    "RT",
    "pm",
    "gonna",
    "CANnot",
    chr(0xA0),
]


def make_texts_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"tweet": pa.array(texts, pa.string())})
    ).coalesce(1)


def test_cleaning_and_stemming_match_worked_examples(spark):
    actual = make_texts_df(spark, [example[0] for example in WORKED_EXAMPLES]).select(
        "tweet",
        cleaning.clean_text("tweet"),
        terms.stemmed_text(tokens.token_text("tweet")),
    )
    assert list(map(tuple, actual.collect())) == WORKED_EXAMPLES


@settings(max_examples=5, deadline=None, database=None)
@given(draw=st.randoms(use_true_random=True))
def test_clean_text_matches_rules_applied_sequentially(spark, draw):
    texts = [
        "".join(draw.choices(TEXT_FRAGMENTS, k=draw.randint(0, 14)))
        for _ in range(4000)
    ]
    expected = reduce(
        lambda column, rule: rule(column), cleaning.CLEANING_RULES, F.col("tweet")
    )
    assert (
        make_texts_df(spark, texts)
        .filter(cleaning.clean_text("tweet") != expected)
        .take(3)
        == []
    )


def test_tokenize_splits_only_whole_word_contractions(spark):
    texts = make_texts_df(spark, ["GONna gonna wannabe gonna_go cannot", "?"])
    assert [row[0] for row in texts.select(tokens.tokenize("tweet")).collect()] == [
        ["GON", "na", "gon", "na", "wannabe", "gonna_go", "can", "not"],
        [],
    ]


@pytest.mark.parametrize(
    ("word", "expected"), [pair.split() for pair in STEMMING_CASES.split(",")]
)
def test_known_stems(word, expected):
    assert porter.stem(word) == expected


def test_stems_and_hashes_of_stacked_suffixes_match_sql():
    roots = ["", *"a b y ay by at hop hopp box fizz o_ relat byy".split()]
    suffixes = [
        *porter.COMPOUND_SUFFIXES,
        *porter.DERIVATIONAL_SUFFIXES,
        *porter.RESIDUAL_SUFFIXES,
    ]
    endings = [
        "",
        "s",
        "es",
        "ies",
        "ied",
        "eed",
        "ed",
        "ing",
        "y",
        "e",
        "ll",
        "ally",
        "ness",
    ]
    words = sorted(
        {"".join(parts) for parts in product(roots, ["", *suffixes], endings)}
    )
    connection = duckdb.connect()
    connection.register("words", pa.table({"id": range(len(words)), "tweet": words}))
    query = shared_sql.build_query(
        shared_sql.tokenize_sql("words"),
        shared_sql.vectors("words"),
        "SELECT token, stem, feature FROM words_words LEFT JOIN words_terms USING (id)",
    )
    expected = connection.sql(query).fetchall()
    assert len(expected) > 8000
    for token, stem, feature in expected:
        assert (porter.stem(token), terms.DEFAULT_TERM_CONFIG.feature(token)) == (
            stem,
            feature,
        ), token


@pytest.mark.parametrize(
    ("term", "signed_hash"),
    [
        ("", 0),
        ("foo", -156908512),
        ("hello", 0x248BFA47),
        ("The quick brown fox jumps over the lazy dog", 0x2E4FF723),
    ],
)
def test_term_hash_matches_published_murmur_values(term, signed_hash):
    assert term_hash(term) == abs(signed_hash)


def test_vectors_are_l2_normalized_and_exclude_stop_word(spark):
    texts = make_texts_df(spark, ["good Good the english", "english _", None])
    vector, *empty_vectors = [
        r[0] for r in texts.select(terms.hashed_vector("tweet")).collect()
    ]
    weights = dict(zip(vector.features, vector.weights))
    assert weights == pytest.approx(
        {98369: 0.8**0.5, terms.DEFAULT_TERM_CONFIG.feature("the"): 0.2**0.5}
    )
    assert empty_vectors == [([], []), ([], [])]


def test_term_config_rejects_too_many_hash_bits():
    with pytest.raises(ValueError, match="bits"):
        terms.TermConfig(bits=21)


def test_stop_list_falls_back_to_join_above_inline_limit(spark, awkward):
    stop_list = StopList(
        read_table(spark, awkward.folder, "stop_words"), largest_inline=1
    )
    actual = stop_list.apply(
        text.stemmed_text(spark, awkward.folder), "stemmed", "tweet_id"
    )
    awkward.assert_gives(
        actual.selectExpr("tweet_id", "stemmed AS kept", "removed"),
        text_sql.STEMS_WITHOUT_STOP_WORDS,
    )
    table_names = ("train_tweets", "test_tweets")
    inputs = [
        filter_labelled(read_tweets(spark, awkward.folder, name))
        for name in table_names
    ]
    comparison = preprocessing_comparison(*inputs, stop_list)
    awkward.assert_gives(comparison, experiments_sql.ACCURACY_BY_PREPROCESSING)
