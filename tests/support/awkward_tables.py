"""Small input tables covering edge cases. All tweets, senders and corrupt lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from moodmill.functions.terms import DEFAULT_TERM_CONFIG

FIRST_BATCH = 300_000_000
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)

POSITIVE_WORDS = "love loving great happy sunny thanks wonderful smiles".split()
NEGATIVE_WORDS = "hate hated awful sad rainy tired terrible cries".split()
NEUTRAL_WORDS = "the a day work to my gonna English coffee 5pm #Monday #week_1 @someone this".split()
STOP_WORDS = (" The ", "the", "MY", "this", "it's", "über", "", None)
HASH_COLLISION_WORDS = ("duzog", "gokob")

EDGE_CASE_TEXTS = [
    "",
    "   ",
    "@a 123 :)",
    "english English",
    f"{WIDE_SPACE}RT @bob: Loving #Spark #spark http://t.example/x1 !!\x1f",
    f"http{NO_BREAK_SPACE}",
    "START the PARTY at 10:30pm on the 3rd",
    "café naïve 😩 привет",
    "I CANnot go\ngonna wanna wannabe gonna_go",
    "ies ied sky skies dying yyy _ __",
    " ".join(HASH_COLLISION_WORDS),
    "great day " * 2000 + "finally",
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n\n",
    "{}",
    "keepalive",
    "17",
    "null",
    '"{}"',
    '[{"0": {"label": 4, "text": "in an array"}}]',
    '{"0": {"label": 4, "text": "cut o',
    '{"0": {"label": 4, "text": "then junk"}} junk',
    '{"0": {"label": 4, "text": "twice"}}, {"1": {"label": 0, "text": "over"}}',
    "{'0': {'label': 4, 'text': 'single quotes'}}",
    '\n {"0": {"label": 4, "text": "great"}}\r\n\nbroken\n{"0": {"label": 0, "text": "a\\nsad"}}',
    json.dumps(
        {
            "name order": {"z": "fine day", "a": 4},
            "upper case first": {
                "body": "sad day",
                "Score": "0",
                "via": {"a": 1, "b": 2},
            },
            "digits as text": {"f2": " padded\x1c", "f10": "004"},
            "": {"label": -1, "text": ""},
            "other class": {"label": 2, "text": "meh"},
            "null": None,
            "scalar": "text",
            "one field": {"text": "lonely"},
            "no field": {},
            "fraction": {"label": 4.0, "text": "x"},
            "boolean": {"label": True, "text": "x"},
            "ten digits": {"label": 1234567890, "text": "x"},
            "line feed": {"label": "4\n", "text": "x"},
            "null label": {"label": None, "text": "x"},
            "shifted": {"Agent": "relay", "label": 4, "text": "x"},
            "null text": {"label": 4, "text": None},
            "number text": {"label": 4, "text": 12345},
            "list text": {"label": 4, "text": ["x"]},
        }
    ),
]


def make_batch_timestamp(batch: int, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after the start of the given test batch."""
    return datetime.fromtimestamp((FIRST_BATCH + batch) * 5, UTC) + timedelta(
        seconds=seconds
    )


def make_envelope(*records: tuple[int, str]) -> str:
    entries = [{"label": label, "text": text} for label, text in records]
    return json.dumps(dict(enumerate(entries)))


def generate_tweet(rng: random.Random) -> tuple[int, str]:
    sentiment = rng.choice((0, 4))
    sentiment_words = (
        POSITIVE_WORDS if (sentiment == 4) == (rng.random() < 0.85) else NEGATIVE_WORDS
    )
    words = rng.choices(sentiment_words, k=rng.randint(1, 3))
    words += rng.choices(NEUTRAL_WORDS, k=rng.randint(0, 5))
    return sentiment, " ".join(rng.sample(words, len(words)))


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    checkpoints, weights = _models(rng)
    return {
        "train_tweets": _generate_tweet_rows(rng),
        "test_tweets": _generate_tweet_rows(rng),
        "train_lines": _lines(rng),
        "test_lines": _lines(rng),
        "model_saves": checkpoints,
        "model_weights": weights,
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def _generate_tweet_rows(rng: random.Random) -> list[tuple]:
    """Generate tweet rows covering batch-level edge cases.

    Batch 1 has a single class, batch 2 has many duplicate texts, batch 15 has no valid labels
    and batch 16 has no terms.
    """
    rows = [(0, 4, None), (1, 4, "love it"), (1, 4, "great day"), (2, None, None)]
    rows += [(2, rng.choice((0, 4, 4)), "RT same old #Monday") for _ in range(40)]
    rows += [(rng.choice((2, 3, 14)), *generate_tweet(rng)) for _ in range(90)]
    rows += [(3, rng.choice((0, 4)), text) for text in EDGE_CASE_TEXTS]
    rows += [(15, None, "sad"), (15, 2, "happy"), (16, 0, "!!!")]
    ids = rng.sample(range(-(2**40), 2**62), len(rows))
    rng.shuffle(rows)
    return [
        (tweet_id, FIRST_BATCH + batch, *fields)
        for tweet_id, (batch, *fields) in zip(ids, rows)
    ]


def _lines(rng: random.Random) -> list[tuple]:
    """Generate raw line rows, including duplicate log entries and a resent payload.

    Batch 0 has no records and batch 7 has no records with a valid label.
    """
    lines = [
        (make_batch_timestamp(0), "{}"),
        (make_batch_timestamp(0, 4.999999), "noise"),
        (make_batch_timestamp(7), make_envelope((2, "meh"))),
    ]
    lines += [(make_batch_timestamp(2, 1), payload) for payload in EDGE_CASE_PAYLOADS]
    lines += [
        (
            make_batch_timestamp(1),
            make_envelope(*((4, text) for text in EDGE_CASE_TEXTS)),
        )
    ]
    for batch in (1, 2, 3, 5) * 6:
        payload = make_envelope(*(generate_tweet(rng) for _ in range(4)))
        lines.append((make_batch_timestamp(batch, rng.uniform(0, 4.9)), payload))
    numbered_lines = [
        (10 * index, *line) for index, line in enumerate([*lines, lines[-1]])
    ]
    rows = numbered_lines + numbered_lines[::4]
    return rng.sample(rows, len(rows))


def _models(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate model checkpoint and weight rows.

    Covers tied timestamps, incomplete writes, missing weights and an unknown model name.
    """
    history = [
        (30, "nb", make_batch_timestamp(-9), True, 40, 0),
        (29, "nb", make_batch_timestamp(3), True, 50, 60),
        (28, "nb", make_batch_timestamp(9), False, 70, 70),
        (21, "sgd", make_batch_timestamp(2, 0.000001), True, 30, 30),
        (22, "sgd", make_batch_timestamp(2, 0.000001), True, 31, 33),
        (15, "perceptron", make_batch_timestamp(-1), True, 0, 0),
        (14, "perceptron", make_batch_timestamp(4), True, 9, 8),
        (10, "pa", make_batch_timestamp(1), False, 5, 5),
        (11, "pa", make_batch_timestamp(30), True, 20, 25),
        (3, "kmeans", make_batch_timestamp(-5), True, 1, 1),
        (2, "kmeans", make_batch_timestamp(-4), False, 2, 2),
        (1, "kmeans", make_batch_timestamp(-3), True, 4, 5),
        (4, "kmeans", make_batch_timestamp(-3), True, 12, 0),
        (40, "NB", make_batch_timestamp(20), True, 1, 1),
    ]
    checkpoints, weights = [], [(99, 0, 1, 1.0)]
    for save_id, model, saved_at, is_complete, rows_0, rows_1 in history:
        is_linear = model in ("sgd", "perceptron", "pa")
        intercept = rng.uniform(-0.1, 0.1) if is_linear else 0.0
        checkpoints.append(
            (save_id, model, saved_at, is_complete, save_id, rows_0, rows_1, intercept)
        )
        if save_id in (15, 3):
            continue
        for class_index, words in enumerate((NEGATIVE_WORDS, POSITIVE_WORDS)):
            for feature in sorted(
                {DEFAULT_TERM_CONFIG.feature(word) for word in rng.sample(words, 6)}
            ):
                magnitude = rng.uniform(0.05, 0.3)
                weight_entry = (
                    (0, feature, magnitude * (2 * class_index - 1))
                    if is_linear
                    else (class_index, feature, magnitude)
                )
                weights.append((save_id, *weight_entry))
    return checkpoints, weights
