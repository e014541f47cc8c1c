"""DuckDB reference SQL for the follower-graph jobs (views ``follows``, ``follow_lines``)."""

FOLLOWER_COUNTS_SQL = """
SELECT id, count(fr)::BIGINT AS followers FROM follows WHERE fr IS NOT NULL GROUP BY id
"""

FOLLOWING_COUNTS_SQL = """
SELECT fr, count(id)::BIGINT AS following FROM follows WHERE fr IS NOT NULL GROUP BY fr
"""

FOLLOWER_OUTLIERS_SQL = """
SELECT id, count(id)::BIGINT AS followers FROM follows WHERE fr IS NOT NULL
GROUP BY id HAVING count(id) > 3
"""

FOLLOWER_COUNT_LINES_SQL = """
SELECT coalesce(CAST(id AS VARCHAR), '') || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM follows WHERE fr IS NOT NULL GROUP BY id
"""

FOLLOW_PAIRS_SQL = r"""
WITH t AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM follow_lines),
     s AS (SELECT line_id, toks, unnest(range(0, len(toks) // 2)) AS pos FROM t)
SELECT line_id, pos::INTEGER AS pos, toks[2 * pos + 1] AS id, toks[2 * pos + 2] AS fr FROM s
"""

TWO_HOP_PATHS_SQL = f"""
WITH e AS ({FOLLOW_PAIRS_SQL})
SELECT a.id AS src, b.fr AS dst FROM e a JOIN e b ON a.fr = b.id
"""

TWO_HOP_REACH_SQL = """
WITH e AS (SELECT DISTINCT id, fr FROM follows WHERE fr IS NOT NULL)
SELECT DISTINCT a.id AS src, b.fr AS dst FROM e a JOIN e b ON a.fr = b.id
WHERE a.id IS NOT NULL AND a.id <> b.fr
"""

TWO_HOP_REACH_SIZE_SQL = f"""
SELECT src, count(*)::BIGINT AS reach FROM ({TWO_HOP_REACH_SQL}) GROUP BY src
"""

CLEAN_EDGES_SQL = """
SELECT DISTINCT id, fr FROM follows WHERE id IS NOT NULL AND fr IS NOT NULL AND id <> fr
"""

MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT a.id AS user_a, a.fr AS user_b
FROM follows a JOIN follows b ON a.id = b.fr AND a.fr = b.id
WHERE a.id < a.fr
"""

FOLLOWER_DEGREE_HISTOGRAM_SQL = """
SELECT followers, count(*)::BIGINT AS users
FROM (SELECT id, count(*)::BIGINT AS followers FROM follows
      WHERE id IS NOT NULL AND fr IS NOT NULL GROUP BY id)
GROUP BY followers
"""

TOP_FOLLOWED_USERS_SQL = """
SELECT (row_number() OVER (ORDER BY followers DESC, id))::INTEGER AS rank, id, followers
FROM (SELECT id, count(*)::BIGINT AS followers FROM follows
      WHERE id IS NOT NULL AND fr IS NOT NULL GROUP BY id)
ORDER BY rank LIMIT 20
"""

FOLLOW_RECOMMENDATIONS_SQL = f"""
WITH e AS ({CLEAN_EDGES_SQL}),
     c AS (SELECT a.fr AS "user", b.id AS candidate, count(*) AS common
           FROM e a JOIN e b ON a.id = b.fr WHERE b.id <> a.fr GROUP BY a.fr, b.id),
     f AS (SELECT * FROM c WHERE NOT EXISTS
           (SELECT 1 FROM e WHERE e.fr = c."user" AND e.id = c.candidate)),
     r AS (SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY common DESC, candidate)
                  AS rank, candidate, common FROM f)
SELECT "user", rank::INTEGER AS rank, candidate, common::BIGINT AS common FROM r WHERE rank <= 10
"""

FOLLOW_TRIANGLES_SQL = """
WITH u AS (SELECT DISTINCT least(id, fr) AS a, greatest(id, fr) AS b FROM follows
           WHERE id IS NOT NULL AND fr IS NOT NULL AND id <> fr)
SELECT count(*)::BIGINT AS triangles
FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b
"""

FOLLOWER_RECIPROCITY_SQL = f"""
WITH e AS ({CLEAN_EDGES_SQL}),
     f AS (SELECT id AS "user", count(*) AS followers FROM e GROUP BY id),
     b AS (SELECT a.id AS "user", count(*) AS followed_back
           FROM e a JOIN e b ON a.id = b.fr AND a.fr = b.id GROUP BY a.id)
SELECT f."user", f.followers::BIGINT AS followers,
       coalesce(b.followed_back, 0)::BIGINT AS followed_back,
       coalesce(b.followed_back, 0) / f.followers AS share
FROM f LEFT JOIN b USING ("user")
"""

AUDIENCE_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT id, fr FROM follows WHERE id IS NOT NULL AND fr IS NOT NULL AND id <> fr),
     k AS (SELECT id, fr, count(*) OVER (PARTITION BY id) AS n FROM e QUALIFY n > 3),
     p AS (SELECT a.id AS account, b.id AS other, count(*)::BIGINT AS common,
                  count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
           FROM k a JOIN k b ON a.fr = b.fr AND a.id <> b.id GROUP BY a.id, b.id)
SELECT account, (row_number() OVER best)::INTEGER AS rank, other, common, similarity
FROM p WINDOW best AS (PARTITION BY account ORDER BY similarity DESC, other)
QUALIFY row_number() OVER best <= 10
"""
