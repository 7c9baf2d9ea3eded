"""DuckDB reference queries for the non-iterative ``clustering`` jobs."""

from moodmill.plans.shared_sql import (
    CURRENT_SAVES,
    assign_clusters_sql,
    build_query,
    tweets,
    vectorize_sql,
)

_ASSIGNED = f"{vectorize_sql(tweets('test'), 'test')}, {CURRENT_SAVES}, {assign_clusters_sql('test')}"

DRIFT_BETWEEN_SAVES = build_query(
    """pairs AS (SELECT save_id, lag(save_id) OVER (ORDER BY saved_at, save_id) AS previous_save_id
                 FROM model_saves WHERE complete AND model = 'kmeans'
                 QUALIFY previous_save_id IS NOT NULL)""",
    """earlier AS (SELECT p.save_id, slot, feature, weight
                   FROM pairs p JOIN model_weights w ON w.save_id = previous_save_id)""",
    """gaps AS (SELECT save_id, slot, (coalesce(a.weight, 0) - coalesce(b.weight, 0)) ** 2 AS gap
                FROM earlier a FULL JOIN model_weights b USING (save_id, slot, feature))""",
    """SELECT save_id, previous_save_id, sqrt(coalesce(sum(gap) FILTER (slot = 0), 0)) AS drift_0,
              sqrt(coalesce(sum(gap) FILTER (slot = 1), 0)) AS drift_1,
              drift_0 < 0.0005 AND drift_1 < 0.0009 AS converged
       FROM pairs LEFT JOIN gaps USING (save_id) GROUP BY save_id, previous_save_id""",
)

NEAREST_CENTRES = build_query(
    _ASSIGNED, "SELECT tweet_id, cluster, dist2 FROM assigned"
)

CLASS_BY_CLUSTER = build_query(
    _ASSIGNED,
    """cells AS (SELECT DISTINCT batch_id, unnest([0, 0, 4, 4]) AS sentiment,
                        unnest([0, 1, 0, 1]) AS cluster FROM assigned)""",
    """SELECT batch_id, sentiment, cluster, count(id) AS n,
              (sum(count(id)) OVER (PARTITION BY sentiment, cluster ORDER BY batch_id))::BIGINT
                  AS running_n
       FROM cells LEFT JOIN assigned USING (batch_id, sentiment, cluster)
       GROUP BY batch_id, sentiment, cluster""",
)

DISTINCTIVE_TERMS = build_query(
    _ASSIGNED,
    """shares AS (
        SELECT cluster, term, count(*) AS tweets, tweets / any_value(members) AS share
        FROM (SELECT *, count(*) OVER (PARTITION BY cluster) AS members FROM assigned)
        JOIN test_terms USING (id) GROUP BY cluster, term)""",
    "gaps AS (SELECT *, 2 * share - sum(share) OVER (PARTITION BY term) AS share_gap FROM shares)",
    """SELECT cluster,
              row_number() OVER (PARTITION BY cluster ORDER BY round(share_gap, 9) DESC, term)::INT
                  AS place,
              term, tweets, share_gap
       FROM gaps QUALIFY place <= 20""",
)

EXEMPLARS = build_query(
    _ASSIGNED,
    """SELECT cluster,
              (row_number() OVER (PARTITION BY cluster ORDER BY round(dist2, 9), id))::INT AS place,
              tweet_id, sentiment, dist2, tweet
       FROM assigned SEMI JOIN test_vectors USING (id) QUALIFY place <= 20""",
)

CLUSTER_QUALITY = build_query(
    _ASSIGNED,
    """members AS (SELECT id, cluster, sentiment, dist2, coalesce(sum(weight ** 2), 0) AS norm
                   FROM assigned LEFT JOIN test_vectors USING (id) GROUP BY ALL)""",
    """sizes AS (SELECT cluster AS target, count(*) AS n, sum(norm) AS norms
                 FROM members GROUP BY cluster)""",
    """sums AS (SELECT cluster AS target, feature, sum(weight) AS total
                FROM members JOIN test_vectors USING (id) GROUP BY ALL)""",
    """dots AS (SELECT id, target, sum(weight * total) AS dot
                FROM test_vectors JOIN sums USING (feature) GROUP BY ALL)""",
    """reach AS (SELECT *, n * norm + norms - 2 * coalesce(dot, 0) AS summed
                 FROM (SELECT *, unnest([0, 1]) AS target FROM members)
                 JOIN sizes USING (target) LEFT JOIN dots USING (id, target))""",
    """means AS (SELECT id, max(summed / nullif(n - 1, 0)) FILTER (target = cluster) AS a,
                        max(summed / n) FILTER (target != cluster) AS b
                 FROM reach GROUP BY id)""",
    """SELECT cluster, count(*) AS tweets, sum(dist2) AS inertia,
              avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END)
                  AS silhouette,
              greatest(count(*) FILTER (sentiment = 0), count(*) FILTER (sentiment = 4))
                  / nullif(count(*) FILTER (sentiment IN (0, 4)), 0) AS purity
       FROM members JOIN means USING (id) GROUP BY cluster""",
)
