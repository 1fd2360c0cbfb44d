"""SQL fragments shared by the reference queries (DuckDB dialect, tables as views)."""

# URL-form decoding of user_tags into a tag list, NULL when an escape is invalid:
# '+' is a space, %XX are UTF-8 bytes, trailing empty pieces are dropped.
TAGS_SQL = r"""
CASE
  WHEN regexp_matches(coalesce(user_tags, ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
  WHEN coalesce(user_tags, '') = '' THEN ['']
  WHEN rtrim(url_decode(replace(coalesce(user_tags, ''), '+', ' ')), ',') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(url_decode(replace(coalesce(user_tags, ''), '+', ' ')), ','), ',')
END
"""

# Genre list of movie_catalog.genres: split on '|', trailing empty pieces dropped.
GENRES_SQL = r"""
CASE
  WHEN genres = '' THEN ['']
  WHEN rtrim(genres, '|') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(genres, '|'), '|')
END
"""

# Country of every distinct (x, y) point of photo_meta: the smallest code among the
# polygons that contain it (on the outer ring counts; strictly inside a hole does not).
POINT_COUNTRY_SQL = r"""
point_country AS (
  WITH pts AS (
    SELECT DISTINCT CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y
    FROM photo_meta
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND latitude <> -1
  ),
  ring_pts AS (
    SELECT shape_id, country, ri, unnest(rings[ri]) AS p, generate_subscripts(rings[ri], 1) AS pi
    FROM (SELECT shape_id, country, rings, unnest(range(1, len(rings) + 1)) AS ri FROM country_shapes)
  ),
  edges AS (
    SELECT a.shape_id, a.country, a.ri, a.p.lon AS x1, a.p.lat AS y1, b.p.lon AS x2, b.p.lat AS y2
    FROM ring_pts a JOIN ring_pts b ON a.shape_id = b.shape_id AND a.ri = b.ri AND b.pi = a.pi + 1
  ),
  boxes AS (
    SELECT shape_id, min(x1) AS min_x, max(x1) AS max_x, min(y1) AS min_y, max(y1) AS max_y
    FROM edges WHERE ri = 1 GROUP BY shape_id
  ),
  ring_tests AS (
    SELECT pts.x, pts.y, e.shape_id, e.country, e.ri,
           sum(CASE WHEN ((e.y1 > pts.y) <> (e.y2 > pts.y))
                     AND pts.x < e.x1 + (e.x2 - e.x1) * (pts.y - e.y1) / (e.y2 - e.y1)
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (pts.y - e.y1) - (e.y2 - e.y1) * (pts.x - e.x1) = 0
                   AND pts.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND pts.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM pts JOIN boxes ON pts.x BETWEEN boxes.min_x AND boxes.max_x AND pts.y BETWEEN boxes.min_y AND boxes.max_y
    JOIN edges e ON e.shape_id = boxes.shape_id
    GROUP BY pts.x, pts.y, e.shape_id, e.country, e.ri
  ),
  shape_tests AS (
    SELECT x, y, shape_id, country,
           bool_or(ri = 1 AND (on_edge OR crossings % 2 = 1)) AS in_outer,
           bool_or(ri > 1 AND crossings % 2 = 1 AND NOT on_edge) AS in_hole
    FROM ring_tests GROUP BY x, y, shape_id, country
  )
  SELECT x, y, min(country) AS country FROM shape_tests WHERE in_outer AND NOT in_hole GROUP BY x, y
)
"""

# photo_meta rows with decoded tags and country, kept when located and really tagged.
KEPT_RECORDS_SQL = (
    "WITH "
    + POINT_COUNTRY_SQL.strip()
    + r""",
decoded AS (
  SELECT photo_id, longitude, latitude, """
    + TAGS_SQL
    + r""" AS tags FROM photo_meta
),
kept AS (
  SELECT d.photo_id, pc.country, d.tags
  FROM decoded d JOIN point_country pc
    ON CAST(d.longitude AS DOUBLE) = pc.x AND CAST(d.latitude AS DOUBLE) = pc.y
  WHERE d.tags IS NOT NULL AND len(d.tags) > 0 AND NOT (len(d.tags) = 1 AND d.tags[1] = '')
)
"""
)

# photo_meta rows with a country, tagged or not (tags are NULL where they can't be decoded).
LOCATED_RECORDS_SQL = (
    "WITH "
    + POINT_COUNTRY_SQL.strip()
    + r""",
located AS (
  SELECT m.photo_id, m.user_id, pc.country, pc.x, pc.y, """
    + TAGS_SQL
    + r""" AS tags
  FROM photo_meta m JOIN point_country pc
    ON CAST(m.longitude AS DOUBLE) = pc.x AND CAST(m.latitude AS DOUBLE) = pc.y
)
"""
)

# Upload month of a photo_meta row: first day of the UTC month of date_uploaded read
# as whole epoch seconds, NULL when date_uploaded is not an integer.
UPLOAD_MONTH_SQL = r"""
CAST(date_trunc('month', CASE WHEN regexp_full_match(date_uploaded, '[+-]?[0-9]{1,18}')
     THEN make_timestamp(CAST(date_uploaded AS BIGINT) * 1000000) END) AS DATE)
"""

# As KEPT_RECORDS_SQL, with each kept record's upload month.
KEPT_RECORDS_BY_MONTH_SQL = (
    "WITH "
    + POINT_COUNTRY_SQL.strip()
    + r""",
decoded AS (
  SELECT photo_id, longitude, latitude, """
    + UPLOAD_MONTH_SQL
    + r""" AS upload_month, """
    + TAGS_SQL
    + r""" AS tags FROM photo_meta
),
kept AS (
  SELECT d.photo_id, pc.country, d.upload_month, d.tags
  FROM decoded d JOIN point_country pc
    ON CAST(d.longitude AS DOUBLE) = pc.x AND CAST(d.latitude AS DOUBLE) = pc.y
  WHERE d.tags IS NOT NULL AND len(d.tags) > 0 AND NOT (len(d.tags) = 1 AND d.tags[1] = '')
)
"""
)

# Seeded MD5 bucket of a rating's (user_id, item_id), as in the rating split.
RATING_BUCKET_SQL = "CAST(('0x' || substr(md5(concat_ws(':', '18', user_id, item_id)), 1, 8)) AS BIGINT) % 100"
