"""Text processing and vocabulary reports over the tweet archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions import cleaning, terms, tokens
from moodmill.operators import features, vocabulary
from moodmill.operators.stop_list import StopList
from moodmill.sources.storage import resolve_output_folder
from moodmill.sources.tables import read_table, read_tweets, stream_table, stream_tweets
from moodmill.streaming.tweets import FrequentTerms, StemDictionary, VectorIngest


def _read_train_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tweets(spark, data_dir, "train_tweets")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs, mentions, punctuation, digits and single letters; return raw and clean text."""
    return _read_train_tweets(spark, data_dir).select(
        "tweet_id",
        cleaning.strip_text("tweet").alias("raw"),
        cleaning.clean_text("tweet").alias("clean"),
    )


def cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's text after every rule that changes it, to trace dropped words."""
    return vocabulary.cleaning_steps(_read_train_tweets(spark, data_dir), "tweet_id")


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cleaning rule's impact on the archive to identify useful or lossy rules."""
    return vocabulary.cleaning_rule_impact(_read_train_tweets(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tweet into word tokens."""
    return _read_train_tweets(spark, data_dir).select(
        "tweet_id", tokens.tokenize("tweet").alias("tokens")
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with each token's stem and frequency."""
    return vocabulary.build_stem_table(_read_train_tweets(spark, data_dir))


def stemmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's stemmed text and label. Stemming is row-wise, so no join is needed."""
    stems = terms.stemmed_text(tokens.token_text("tweet"))
    return _read_train_tweets(spark, data_dir).select(
        "tweet_id", "sentiment", stems.alias("stemmed")
    )


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequencies of each tweet."""
    return features.explode_tweet_terms(_read_train_tweets(spark, data_dir), "tweet_id")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove custom stop words from each tweet's stems and count how many were removed."""
    stop_list = StopList(read_table(spark, data_dir, "stop_words"))
    filtered = stop_list.apply(stemmed_text(spark, data_dir), "stemmed", "tweet_id")
    return filtered.selectExpr("tweet_id", "stemmed AS kept", "removed")


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's L2-normalized hashed vector, one row per feature."""
    return features.explode_tweet_features(
        _read_train_tweets(spark, data_dir), "tweet_id"
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that share a hash bucket and are therefore indistinguishable to the models."""
    return vocabulary.find_hash_collisions(
        vocabulary.build_term_table(_read_train_tweets(spark, data_dir))
    )


def unseen_feature_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation batch's rate of features absent from the labelled training data."""
    train_tweets = features.filter_labelled(_read_train_tweets(spark, data_dir))
    return features.unseen_feature_rate(
        train_tweets, read_tweets(spark, data_dir, "test_tweets")
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct terms and occupied buckets by batch to track hash saturation."""
    return vocabulary.vocabulary_growth(_read_train_tweets(spark, data_dir))


def feature_vectors_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archive into a vector table and return its contents."""
    tweets = stream_table(spark, data_dir, "train_tweets")
    return (
        VectorIngest(tweets, resolve_output_folder(spark, out_dir))
        .run()
        .table.read_all()
    )


def stem_dictionary_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archive into a lookup table of each token's stem and feature, and return it."""
    tweets = stream_tweets(spark, data_dir, "train_tweets")
    return (
        StemDictionary(tweets, resolve_output_folder(spark, out_dir)).run().dictionary()
    )


def approx_frequent_terms_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archive and estimate each class's most frequent terms as stop-word candidates."""
    tweets = stream_tweets(spark, data_dir, "train_tweets")
    return FrequentTerms(tweets, resolve_output_folder(spark, out_dir)).run().terms()
