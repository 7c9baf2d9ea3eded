"""Mapping from each job expressible in SQL to its DuckDB reference query."""

from moodmill.plans import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    ingest,
    ingest_sql,
    text,
    text_sql,
    training,
    training_sql,
)

STATEMENTS = {
    ingest.split_lines: ingest_sql.FEED_PIECES,
    ingest.parse_envelopes: ingest_sql.FEED_RECORDS,
    ingest.quarantine_rejects: ingest_sql.FEED_REJECTS,
    ingest.envelope_layouts: ingest_sql.RECORD_LAYOUTS,
    ingest.batch_progress: ingest_sql.BATCH_PROGRESS,
    ingest.row_index: ingest_sql.ROW_NUMBERS,
    ingest.land_tweets_stream: ingest_sql.LANDED_TWEETS,
    text.clean_text: text_sql.CLEANED_TEXTS,
    text.cleaning_steps: text_sql.CHANGED_TEXTS,
    text.cleaning_rule_impact: text_sql.RULE_IMPACT,
    text.tokenize: text_sql.TOKEN_LISTS,
    text.stem_corpus: text_sql.STEM_TABLE,
    text.stemmed_text: text_sql.STEMMED_TEXTS,
    text.extract_terms: text_sql.TERM_COUNTS,
    text.remove_stop_words: text_sql.STEMS_WITHOUT_STOP_WORDS,
    text.hashed_features: text_sql.HASHED_FEATURES,
    text.hash_collisions: text_sql.COLLIDING_TERMS,
    text.unseen_feature_rate: text_sql.UNSEEN_FEATURES,
    text.feature_vectors_stream: text_sql.VECTOR_TABLE,
    text.stem_dictionary_stream: text_sql.STEM_DICTIONARY,
    training.nb_train: training_sql.LOG_PROBABILITIES,
    training.top_sentiment_terms: training_sql.MOST_INFORMATIVE_TERMS,
    training.resume_nb_stream: training_sql.INCREMENTAL_TOTALS,
    evaluation.current_models: evaluation_sql.CURRENT_WEIGHTS,
    evaluation.nb_predict: evaluation_sql.BAYES_PREDICTIONS,
    evaluation.linear_predict: evaluation_sql.LINEAR_PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.compare_models: evaluation_sql.BATCH_METRICS,
    evaluation.final_report: evaluation_sql.FINAL_REPORT,
    evaluation.backtest_model_saves: evaluation_sql.SAVE_ACCURACIES,
    evaluation.replay_model_reloads: evaluation_sql.REPLAYED_BATCHES,
    evaluation.model_agreement: evaluation_sql.PAIR_AGREEMENT,
    evaluation.model_auc: evaluation_sql.RANK_SUM_AUC,
    evaluation.confident_errors: evaluation_sql.CONFIDENT_ERRORS,
    evaluation.sentiment_by_hashtag: evaluation_sql.HASHTAG_SENTIMENT,
    evaluation.evaluate_classifiers_stream: evaluation_sql.FEED_METRICS,
    evaluation.score_tweets_stream: evaluation_sql.PREDICTION_TABLE,
    evaluation.sentiment_trend_stream: evaluation_sql.ROLLING_SENTIMENT,
    experiments.nb_holdout_report: experiments_sql.HOLDOUT_REPORT,
    experiments.nb_learning_curve: experiments_sql.LEARNING_CURVE,
    experiments.nb_test_then_train: experiments_sql.PREQUENTIAL_ACCURACY,
    experiments.nb_smoothing_search: experiments_sql.ACCURACY_BY_SMOOTHING,
    experiments.hash_width_search: experiments_sql.ACCURACY_BY_HASH_WIDTH,
    experiments.preprocessing_comparison: experiments_sql.ACCURACY_BY_PREPROCESSING,
    clustering.centroid_drift: clustering_sql.DRIFT_BETWEEN_SAVES,
    clustering.cluster_assign: clustering_sql.NEAREST_CENTRES,
    clustering.cluster_contingency: clustering_sql.CLASS_BY_CLUSTER,
    clustering.cluster_top_terms: clustering_sql.DISTINCTIVE_TERMS,
    clustering.cluster_exemplars: clustering_sql.EXEMPLARS,
    clustering.cluster_quality: clustering_sql.CLUSTER_QUALITY,
}
