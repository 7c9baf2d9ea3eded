"""Constants shared by the feeds, the stored models and all jobs."""

NEGATIVE = 0
POSITIVE = 4
CLASSES = (NEGATIVE, POSITIVE)

BATCH_SECONDS = 5
LONG_BATCH_SECONDS = 15

HASH_BITS = 20
FEATURE_COUNT = 1 << HASH_BITS

# Size of the LRU caches for stems and hashes. Each Python worker holds its own, even when idle.
WORD_CACHE_SIZE = 1 << 15

# Constant feature, 1 for every tweet: its weight is the intercept and its sum is the tweet count.
INTERCEPT_FEATURE = -1

NAIVE_BAYES = "nb"
KMEANS = "kmeans"
LINEAR_MODELS = ("sgd", "perceptron", "pa")
CLASSIFIERS = (NAIVE_BAYES, *LINEAR_MODELS)

# Scores are compared at nine decimals so floating-point summation order does not affect results.
# MIN_POSITIVE_SCORE is the smallest value that is still positive after that rounding.
SCORE_DECIMALS = 9
MIN_POSITIVE_SCORE = 5e-10
