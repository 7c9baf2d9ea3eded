"""DuckDB SQL reference implementations of the ``ingest`` jobs."""

from moodmill.plans.shared_sql import build_query, records

FEED_PIECES = build_query(records("train"), "SELECT * FROM train_pieces")

FEED_RECORDS = build_query(records("train"), "SELECT * EXCLUDE (id) FROM train")

FEED_REJECTS = build_query(
    records("train"),
    """SELECT line_id, piece, record_key, batch_id, reason
       FROM train_records WHERE reason IS NOT NULL
       UNION ALL
       SELECT line_id, piece, '', batch_id, 'bad_envelope'
       FROM train_envelopes WHERE envelope IS NULL""",
)

RECORD_LAYOUTS = build_query(
    records("train"),
    """SELECT batch_id, names[1] AS label_field, names[2] AS text_field, count(*) AS n_records,
              count(*) FILTER (reason IS NULL) AS n_valid, max(len(names))::INT AS max_fields
       FROM train_records WHERE len(names) > 1 GROUP BY ALL""",
)

BATCH_PROGRESS = " UNION ALL ".join(f"""(WITH {records("train", seconds=seconds)}
         SELECT {seconds} AS interval_seconds, batch_id,
                row_number() OVER (ORDER BY batch_id) AS batch_number, count(*) AS n_records,
                (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS total_records
         FROM train GROUP BY batch_id)""" for seconds in (5, 15))

ROW_NUMBERS = """
    SELECT tweet_id, batch_id,
           row_number() OVER (PARTITION BY batch_id ORDER BY tweet_id) AS row_idx
    FROM train_tweets WHERE tweet IS NOT NULL"""

LANDED_TWEETS = build_query(
    records("train"),
    records("test"),
    """SELECT 'train' AS feed, * EXCLUDE (id) FROM train
       UNION ALL SELECT 'test', * EXCLUDE (id) FROM test""",
)
