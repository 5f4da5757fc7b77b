"""Catalog quality and matching reports.

Play-to-catalog matching works on distinct match keys: plays are first counted
per (song, artist, length) key and the catalog is reduced per key, so the join
sees each key once per side instead of every play times every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normal_form, rtrim_spaces, user_id_int
from encore.operators.components import components
from encore.operators.totals import share, with_total
from encore.plans import star
from encore.session import materialize
from encore.sources.tables import listen_log, staged_events, staged_songs


def _play_keys(log: DataFrame) -> DataFrame:
    """Plays (every row, repeats counted) with the trimmed match key."""
    return log.where(F.col("page") == "NextSong").select(
        "*", rtrim_spaces("song").alias("_ks"), rtrim_spaces("artist").alias("_ka"), F.col("length").alias("_kl"))


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("*", rtrim_spaces("title").alias("_ks"), rtrim_spaces("artist_name").alias("_ka"),
                          F.col("duration").alias("_kl")).where(
        F.col("_ks").isNotNull() & F.col("_ka").isNotNull() & F.col("_kl").isNotNull())


def catalog_match_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays that match no catalog song id, exactly one, or several, with their shares."""
    keyed = _play_keys(log).groupBy("_ks", "_ka", "_kl").agg(F.count(F.lit(1)).alias("_n"))
    ids = _catalog_keys(catalog).groupBy("_ks", "_ka", "_kl").agg(F.countDistinct("song_id").alias("_ids"))
    j = keyed.join(ids, ["_ks", "_ka", "_kl"], "left")
    n = F.coalesce(F.col("_ids"), F.lit(0))
    cls = F.when(n == 0, "none").when(n == 1, "one").otherwise("many")
    per = j.groupBy(cls.alias("match_class")).agg(F.sum("_n").cast("bigint").alias("plays"))
    return with_total(per, "plays", "_all").select("match_class", "plays", share("plays", "_all").alias("share"))


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (song, artist) pairs the catalog cannot match, with plays, listeners and a near-miss flag."""
    plays = _play_keys(log).groupBy("song", "artist", "length", "_ks", "_ka", "_kl", user_id_int("userId").alias("_user")).agg(
        F.count(F.lit(1)).alias("_n"))
    keys = _catalog_keys(catalog).select("_ks", "_ka", "_kl").distinct()
    unmatched = plays.join(keys, ["_ks", "_ka", "_kl"], "left_anti")
    names = _catalog_keys(catalog).select("_ks", "_ka").distinct().withColumn("_named", F.lit(True))
    flagged = unmatched.join(names, ["_ks", "_ka"], "left")
    # Unmatched with the same names means the catalog's duration differs from the played length.
    near = F.coalesce(F.col("_named"), F.lit(False)) & F.col("length").isNotNull()
    return flagged.groupBy("song", "artist").agg(
        F.sum("_n").alias("plays"),
        F.countDistinct("_user").alias("listeners"),
        F.bool_or(near).alias("near_miss"),
    )


def ambiguous_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Match keys (trimmed title and artist name, duration) that point to several song ids."""
    rows = catalog.where(F.col("song_id").isNotNull())
    agg = rows.groupBy(rtrim_spaces("title").alias("title"), rtrim_spaces("artist_name").alias("artist_name"), "duration").agg(
        F.sort_array(F.collect_set("song_id")).alias("song_ids"), F.count(F.lit(1)).alias("records"))
    return agg.where(F.size("song_ids") >= 2)


def conflicting_song_records(catalog: DataFrame) -> DataFrame:
    """Song ids delivered with more than one differing record."""
    rows = catalog.where(F.col("song_id").isNotNull())
    agg = rows.groupBy("song_id").agg(
        F.countDistinct(F.struct("title", "artist_id", "artist_name", "duration", "year")).alias("versions"),
        F.count(F.lit(1)).alias("records"))
    return agg.where(F.col("versions") >= 2)


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids credited under several names, with the names and the number of songs."""
    rows = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    agg = rows.groupBy("artist_id").agg(
        F.sort_array(F.collect_set("artist_name")).alias("names"), F.countDistinct("song_id").alias("songs"))
    return agg.where(F.size("names") >= 2)


def catalog_year_stats(catalog: DataFrame) -> DataFrame:
    """Songs, records and durations per release year of the song dimension (0 and NULL included)."""
    return star.song(catalog).groupBy("year").agg(
        F.countDistinct("song_id").alias("songs"), F.count(F.lit(1)).alias("records"),
        F.avg("duration").alias("avg_duration"), F.max("duration").alias("max_duration"))


def normalized_catalog_match(log: DataFrame, catalog: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Plays matched exactly, only under a tolerant match, or not at all, with the song ids reached.

    The tolerant form ignores case, Unicode composition and extra white space
    and accepts durations within ``tolerance`` seconds. It is an equi-join on
    the normalized names followed by the duration test, on distinct play keys.
    """
    keyed = _play_keys(log).groupBy("song", "artist", "length", "_ks", "_ka", "_kl").agg(F.count(F.lit(1)).alias("_n"))
    cat = _catalog_keys(catalog)
    exact = keyed.select("song", "artist", "length", "_ks", "_ka", "_kl").join(
        cat.select("_ks", "_ka", "_kl", "song_id"), ["_ks", "_ka", "_kl"])
    exact_keys = exact.select("song", "artist", "length").distinct().withColumn("_exact", F.lit(True))

    pk = keyed.select("song", "artist", "length").distinct().where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
    pk = pk.select("*", normal_form("song").alias("_ns"), normal_form("artist").alias("_na"))
    ck = cat.select("song_id", "duration", normal_form("title").alias("_ns"), normal_form("artist_name").alias("_na"))
    tol = pk.join(ck, ["_ns", "_na"]).where(F.abs(F.col("duration") - F.col("length")) <= F.lit(tolerance))
    tol_keys = tol.select("song", "artist", "length").distinct().withColumn("_tol", F.lit(True))

    nk = ["song", "artist", "length"]
    kinds = keyed.join(exact_keys, nk, "left").join(tol_keys, nk, "left").select(
        *nk, "_n", F.when(F.col("_exact"), "exact").when(F.col("_tol"), "normalized").otherwise("none").alias("match_kind"))
    plays = kinds.groupBy("match_kind").agg(F.sum("_n").cast("bigint").alias("plays"))
    reached = (
        exact.select(*nk, "song_id").join(kinds.where(F.col("match_kind") == "exact").select(*nk), nk, "left_semi")
        .select(F.lit("exact").alias("match_kind"), "song_id")
        .unionByName(tol.select(*nk, "song_id").join(kinds.where(F.col("match_kind") == "normalized").select(*nk), nk, "left_semi")
                     .select(F.lit("normalized").alias("match_kind"), "song_id"))
    ).groupBy("match_kind").agg(F.countDistinct("song_id").alias("song_ids"))
    spine = plays.sparkSession.createDataFrame([("exact",), ("normalized",), ("none",)], "match_kind string")
    return spine.join(plays, "match_kind", "left").join(reached, "match_kind", "left").select(
        "match_kind", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("song_ids", F.lit(0)).cast("bigint").alias("song_ids"))


def distinct_listeners_per_song(songplays: DataFrame) -> DataFrame:
    """Exact distinct listeners and fact rows per played song id."""
    return songplays.where(F.col("sp_song_id").isNotNull()).groupBy(F.col("sp_song_id").alias("song_id")).agg(
        F.countDistinct("sp_user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))


def canonical_songs(catalog: DataFrame) -> DataFrame:
    """One canonical id for every catalog song id: the smallest of all ids of the same song.

    Song ids are of one song if they share a match key (title, artist name and
    duration), directly or through other ids. Per key every id is linked with the
    smallest one only, so a key with very many ids gives no pairs of them.
    """
    ids = catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", rtrim_spaces("title").alias("_t"), rtrim_spaces("artist_name").alias("_a"), F.col("duration").alias("_d")).distinct()
    keyed = ids.where(F.col("_t").isNotNull() & F.col("_a").isNotNull() & F.col("_d").isNotNull())
    first = keyed.groupBy("_t", "_a", "_d").agg(F.min("song_id").alias("_first"))
    songs = components(keyed.join(first, ["_t", "_a", "_d"]).select("song_id", "_first"))
    named = ids.select("song_id").distinct().join(songs, F.col("song_id") == F.col("node"), "left").select(
        "song_id", F.coalesce("root", "song_id").alias("canonical_id"))
    sizes = named.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("song_ids"))
    return named.join(sizes, "canonical_id").select("song_id", "canonical_id", "song_ids")


def star_link_check(facts: DataFrame, song: DataFrame, artist: DataFrame, time: DataFrame, users: DataFrame) -> DataFrame:
    """For each link of the fact table, the plays that a join would lose, keep or multiply.

    Facts and dimension rows are counted per key before they meet, so a popular
    song or a busy second adds no rows to the join.
    """

    def link(name: str, dimension: DataFrame, keys: dict[str, tuple]) -> DataFrame:
        f = facts.groupBy(*[c.alias(k) for k, (c, _) in keys.items()]).agg(F.count(F.lit(1)).alias("_facts"))
        d = dimension.groupBy(*[c.alias(k) for k, (_, c) in keys.items()]).agg(F.count(F.lit(1)).alias("_rows"))
        filled = F.lit(True)
        for k in keys:
            filled = filled & F.col(k).isNotNull()
        n, rows = F.col("_facts"), F.coalesce("_rows", F.lit(0))

        def total(when):
            return F.coalesce(F.sum(F.when(when, n)), F.lit(0)).cast("bigint")

        return f.join(d, list(keys), "left").agg(
            F.lit(name).alias("link"), total(~filled).alias("null_key"), total(filled & (rows == 0)).alias("missing"),
            total(rows == 1).alias("single"), total(rows > 1).alias("multiple"),
            F.coalesce(F.sum(n * rows), F.lit(0)).cast("bigint").alias("joined_rows"))

    return (link("song", song, {"k": (F.col("sp_song_id"), F.col("song_id"))})
            .unionByName(link("artist", artist, {"k": (F.col("sp_artist_id"), F.col("artist_id"))}))
            .unionByName(link("time", time, {"k": (F.col("sp_start_time"), F.col("start_time"))}))
            .unionByName(link("users", users, {"k": (F.col("sp_user_id").cast("int"), F.col("user_id")), "l": (F.col("sp_level"), F.col("level"))})))


# Runners over a data folder.

def run_catalog_match_report(spark: SparkSession, root: str) -> DataFrame:
    return catalog_match_report(listen_log(spark, root), staged_songs(spark, root))


def run_unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_plays(listen_log(spark, root), staged_songs(spark, root))


def run_ambiguous_catalog_keys(spark: SparkSession, root: str) -> DataFrame:
    return ambiguous_catalog_keys(staged_songs(spark, root))


def run_conflicting_song_records(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_song_records(staged_songs(spark, root))


def run_artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return artist_name_variants(staged_songs(spark, root))


def run_catalog_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return catalog_year_stats(staged_songs(spark, root))


def run_normalized_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    return normalized_catalog_match(listen_log(spark, root), staged_songs(spark, root))


def run_distinct_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    return distinct_listeners_per_song(star.songplay_rows(staged_events(spark, root), staged_songs(spark, root)))


def run_canonical_songs(spark: SparkSession, root: str) -> DataFrame:
    return canonical_songs(staged_songs(spark, root))


def run_star_link_check(spark: SparkSession, root: str) -> DataFrame:
    events, songs = staged_events(spark, root), staged_songs(spark, root)
    # Ids play no part in the links, so the facts need not be numbered; they are stored once for all four.
    facts = materialize(star.songplay_rows(events, songs))
    return star_link_check(facts, star.song(songs), star.artist(songs), star.time(events), star.users(events))


# DuckDB statements over the views listen_log and song_records.

_MATCH = """p AS (SELECT *, rtrim(song, ' ') AS ks, rtrim(artist, ' ') AS ka, length AS kl FROM listen_log WHERE page = 'NextSong'),
c AS (SELECT *, rtrim(title, ' ') AS ks, rtrim(artist_name, ' ') AS ka, duration AS kl FROM song_records
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL)"""

CATALOG_MATCH_REPORT_SQL = "WITH " + _MATCH + """, m AS (SELECT p.ks, p.ka, p.kl, p.ts, p.sessionId, p.itemInSession, p.source_file,
  (SELECT count(DISTINCT c.song_id) FROM c WHERE c.ks = p.ks AND c.ka = p.ka AND c.kl = p.kl) AS n FROM p),
k AS (SELECT CASE WHEN n = 0 THEN 'none' WHEN n = 1 THEN 'one' ELSE 'many' END AS match_class FROM m)
SELECT match_class, count(*) AS plays, count(*) / sum(count(*)) OVER () AS share FROM k GROUP BY 1"""

UNMATCHED_PLAYS_SQL = "WITH " + _MATCH + """, u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ks = p.ks AND c.ka = p.ka AND c.kl = p.kl))
SELECT song, artist, count(*) AS plays,
  count(DISTINCT CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId) AS INTEGER) END) AS listeners,
  bool_or(EXISTS (SELECT 1 FROM c WHERE c.ks = u.ks AND c.ka = u.ka AND c.kl <> u.kl)) AS near_miss
FROM u GROUP BY 1, 2"""

AMBIGUOUS_CATALOG_KEYS_SQL = """SELECT rtrim(title, ' ') AS title, rtrim(artist_name, ' ') AS artist_name, duration,
  list_sort(list_distinct(list(song_id))) AS song_ids, count(*) AS records
FROM song_records WHERE song_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT song_id) >= 2"""

CONFLICTING_SONG_RECORDS_SQL = """SELECT song_id, count(DISTINCT {'t': title, 'ai': artist_id, 'an': artist_name, 'd': duration, 'y': year}) AS versions,
  count(*) AS records FROM song_records WHERE song_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT {'t': title, 'ai': artist_id, 'an': artist_name, 'd': duration, 'y': year}) >= 2"""

ARTIST_NAME_VARIANTS_SQL = """SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names, count(DISTINCT song_id) AS songs
FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2"""

CATALOG_YEAR_STATS_SQL = "WITH s AS (" + star.SONG_SQL + """)
SELECT year, count(DISTINCT song_id) AS songs, count(*) AS records, avg(duration) AS avg_duration, max(duration) AS max_duration
FROM s GROUP BY 1"""

DISTINCT_LISTENERS_PER_SONG_SQL = "WITH " + star.FACT_ROWS_SQL + """
SELECT sp_song_id AS song_id, count(DISTINCT sp_user_id) AS listeners, count(*) AS plays
FROM fact_rows WHERE sp_song_id IS NOT NULL GROUP BY 1"""

NORMALIZED_CATALOG_MATCH_SQL = "WITH " + _MATCH + """,
nf AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(song)), '\\s+', ' ', 'g')) AS ns,
  trim(regexp_replace(lower(nfc_normalize(artist)), '\\s+', ' ', 'g')) AS na FROM p),
cn AS (SELECT song_id, duration, trim(regexp_replace(lower(nfc_normalize(title)), '\\s+', ' ', 'g')) AS ns,
  trim(regexp_replace(lower(nfc_normalize(artist_name)), '\\s+', ' ', 'g')) AS na FROM song_records WHERE duration IS NOT NULL),
k AS (SELECT nf.*, EXISTS (SELECT 1 FROM c WHERE c.ks = nf.ks AND c.ka = nf.ka AND c.kl = nf.kl) AS ex,
  EXISTS (SELECT 1 FROM cn WHERE cn.ns = nf.ns AND cn.na = nf.na AND abs(cn.duration - nf.length) <= 0.01) AS tol FROM nf),
kinds AS (SELECT *, CASE WHEN ex THEN 'exact' WHEN tol THEN 'normalized' ELSE 'none' END AS match_kind FROM k),
ids AS (
  SELECT 'exact' AS match_kind, c.song_id FROM kinds JOIN c ON c.ks = kinds.ks AND c.ka = kinds.ka AND c.kl = kinds.kl
  WHERE kinds.match_kind = 'exact'
  UNION ALL
  SELECT 'normalized', cn.song_id FROM kinds JOIN cn ON cn.ns = kinds.ns AND cn.na = kinds.na AND abs(cn.duration - kinds.length) <= 0.01
  WHERE kinds.match_kind = 'normalized'),
spine AS (SELECT unnest(['exact', 'normalized', 'none']) AS match_kind)
SELECT spine.match_kind, coalesce((SELECT count(*) FROM kinds WHERE kinds.match_kind = spine.match_kind), 0) AS plays,
  coalesce((SELECT count(DISTINCT song_id) FROM ids WHERE ids.match_kind = spine.match_kind), 0) AS song_ids
FROM spine"""

CANONICAL_SONGS_SQL = """WITH RECURSIVE k AS (SELECT DISTINCT song_id AS s, rtrim(title, ' ') AS t, rtrim(artist_name, ' ') AS a, duration AS d
  FROM song_records WHERE song_id IS NOT NULL),
l AS (SELECT DISTINCT x.s AS a, y.s AS b FROM k x JOIN k y ON x.t = y.t AND x.a = y.a AND x.d = y.d),
r AS (SELECT DISTINCT s AS a, s AS b FROM k UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
c AS (SELECT a AS song_id, min(b) AS canonical_id FROM r GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY canonical_id) AS song_ids FROM c"""

_DIMENSIONS = f"""song AS ({star.SONG_SQL}), artist AS ({star.ARTIST_SQL}), time AS ({star.TIME_SQL}), users AS ({star.USERS_SQL})"""

STAR_LINK_CHECK_SQL = "WITH " + star.FACT_ROWS_SQL + ", " + _DIMENSIONS + """, c AS (SELECT f.*,
  (SELECT count(*) FROM song WHERE song_id = sp_song_id) AS song, (SELECT count(*) FROM artist WHERE artist_id = sp_artist_id) AS artist,
  (SELECT count(*) FROM time WHERE start_time = sp_start_time) AS time,
  (SELECT count(*) FROM users WHERE user_id = CAST(sp_user_id AS INTEGER) AND level = sp_level) AS users FROM fact_rows f),
u AS (SELECT 'song' AS link, sp_song_id IS NULL AS n, song AS m FROM c UNION ALL SELECT 'artist', sp_artist_id IS NULL, artist FROM c
  UNION ALL SELECT 'time', sp_start_time IS NULL, time FROM c UNION ALL SELECT 'users', sp_user_id IS NULL OR sp_level IS NULL, users FROM c)
SELECT link, count(*) FILTER (WHERE n) AS null_key, count(*) FILTER (WHERE NOT n AND m = 0) AS missing, count(*) FILTER (WHERE m = 1) AS single,
  count(*) FILTER (WHERE m > 1) AS multiple, CAST(sum(m) AS BIGINT) AS joined_rows FROM u GROUP BY 1"""
