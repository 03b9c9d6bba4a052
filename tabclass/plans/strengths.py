"""What players and teams are good at, and ratings saved from a player's other rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass import presets
from tabclass.operators.filling import nearest_known
from tabclass.operators.prepare import FOOTBALL, parsed_rows
from tabclass.plans.common import FEATURES, KEY, LABEL, PARSED_PLAYERS_SQL, PREPARED_COLS, raw_players, sql_rating
from tabclass.plans.preparation import UPSERT_PREPARED_PLAYERS_SQL
from tabclass.plans.similarity import keyed_players
from tabclass.sources.workspace import materialize

CLASSES = list(presets.POSITION_CLASSES)
GOALKEEPER_CLASS = "Goalkeeper"
TEAM_CLASSES = [*CLASSES, GOALKEEPER_CLASS]
NAMED_RATINGS = 3


def fill_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows, and those that only single unusable ratings kept out, filled from the player's other rows.

    A gap takes the latest usable value up to its row, else the earliest later
    one, whatever position the player held then; among rows of the same moment
    the smallest value counts.  Filled values never fill other gaps.  Only
    players with a gap are shuffled.
    """
    parsed = parsed_rows(raw_players(spark, data_dir), FOOTBALL, ["ingested_at"], spark.sparkContext.defaultParallelism)
    day = F.floor(F.unix_seconds("ingested_at") / 86400).alias("_day")
    rows = materialize(parsed.select(*KEY, day, "ingested_at", *FEATURES, F.col("_label").alias(LABEL)))

    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEATURES])
    labelled = rows.where(F.col(LABEL).isin(CLASSES)).withColumn("filled_columns", F.filter(missing, lambda x: x.isNotNull()))
    complete = labelled.where(F.size("filled_columns") == 0)
    broken = labelled.where(F.size("filled_columns") > 0)

    periods = ["fifa_version", "fifa_update", "_day"]
    moment = ["player_id", *periods, "ingested_at"]
    history = rows.join(broken.select("player_id").distinct(), "player_id", "left_semi")
    history = history.groupBy(*moment).agg(*[F.min(c).alias(c) for c in FEATURES])
    known = nearest_known(history, "player_id", periods, "ingested_at", FEATURES)
    known = known.select(*moment, *[F.col(c).alias(f"_known_{c}") for c in FEATURES])
    filled = broken.join(known, moment).select(
        *KEY, *[F.coalesce(c, f"_known_{c}").alias(c) for c in FEATURES], LABEL, "filled_columns"
    )
    columns = [*PREPARED_COLS, "filled_columns"]
    return complete.select(*columns).unionByName(filled.dropna(subset=FEATURES).select(*columns))


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's three strongest and three weakest ratings per game version, among players of the same class.

    A rating stands as high as the number of peers below it less the number
    above it.  Peers are counted per value, never paired; players without
    peers get empty lists.  Only whole players are shuffled, not their single
    ratings: the standings are few, as ratings have about a hundred values.
    """
    newest = F.struct("fifa_update", LABEL, *FEATURES)
    players = keyed_players(spark, data_dir).groupBy("player_id", "fifa_version").agg(F.max(newest).alias("row"))
    players = materialize(players.select("player_id", "fifa_version", "row.*"))

    ratings = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("value")) for i, c in enumerate(FEATURES)])
    long = players.repartition("player_id").select(*KEY, LABEL, F.inline(ratings))
    scale = ["fifa_version", LABEL, "place"]
    counts = players.select("fifa_version", LABEL, F.inline(ratings)).groupBy(*scale, "value").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*scale).orderBy("value"))
    total = F.sum("n").over(Window.partitionBy(*scale))
    # Below: up_to - n.  Above: total - up_to.
    standings = counts.select(*scale, "value", (2 * up_to - F.col("n") - total).alias("standing"), (total - 1).alias("peers"))

    ranked = long.join(F.broadcast(standings), [*scale, "value"]).groupBy(*KEY, LABEL).agg(
        F.max("peers").alias("peers"), F.collect_list(F.struct("standing", "place")).alias("ratings")
    )
    names = F.array(*[F.lit(c) for c in FEATURES])

    def first(sign: int):
        """Names of the first ratings by signed standing, then by feature order."""
        keys = F.transform("ratings", lambda r: F.struct((sign * r["standing"]).alias("standing"), r["place"].alias("place")))
        top = F.slice(F.array_sort(keys), 1, NAMED_RATINGS)
        listed = F.transform(top, lambda r: F.element_at(names, r["place"] + 1))
        return F.when(F.col("peers") > 0, listed).otherwise(F.array().cast("array<string>"))

    return ranked.select(*KEY, LABEL, "peers", first(-1).alias("strengths"), first(1).alias("weaknesses"))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game version, club and position class: players, their mean overall rating, the league's mean and the club's rank.

    A player counts once per version, with the newest usable row.  Clubs
    without players in a class have a row with 0 players and no rank.
    """
    spec = replace(FOOTBALL, feature_cols=["overall"])
    extra = ["ingested_at", "club_team_id", "league_id"]
    rows = parsed_rows(raw_players(spark, data_dir), spec, extra, spark.sparkContext.defaultParallelism)
    rows = rows.withColumn("class", F.when(F.col("_token") == presets.GOALKEEPER_CODE, GOALKEEPER_CLASS).otherwise(F.col("_label")))
    usable = rows.where(F.col("class").isin(TEAM_CLASSES)).dropna(subset=["club_team_id", "league_id", "overall"])
    newest = F.struct(-F.col("fifa_update"), -F.unix_micros("ingested_at"), "club_team_id", "league_id", "class", "overall")
    counted = usable.groupBy("player_id", "fifa_version").agg(F.min(newest).alias("row")).select("fifa_version", "row.*")

    club = ["fifa_version", "league_id", "club_team_id"]
    in_class = {c: F.col("class") == c for c in TEAM_CLASSES}
    per_class = F.array(*[
        F.struct(F.lit(c).alias("position_class"), F.count_if(here).alias("players"), F.sum(F.when(here, F.col("overall"))).alias("total"))
        for c, here in in_class.items()
    ])
    clubs = counted.groupBy(*club).agg(per_class.alias("classes")).select(*club, F.inline("classes"))
    clubs = clubs.withColumn("mean_overall", F.try_divide("total", "players"))
    # One row for each club of a league.
    league = Window.partitionBy("fifa_version", "league_id", "position_class")
    rank = F.rank().over(league.orderBy(F.col("mean_overall").desc_nulls_last()))
    return clubs.select(
        *club,
        "position_class",
        "players",
        "mean_overall",
        F.try_divide(F.sum("total").over(league), F.sum("players").over(league)).alias("league_mean"),
        F.when(F.col("players") > 0, rank).alias("league_rank"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns.

_GAPS = "list_filter([" + ", ".join(f"CASE WHEN r.{c} IS NULL THEN '{c}' END" for c in FEATURES) + "], lambda x: x IS NOT NULL)"
_TIME = "({0}.fifa_version, {0}.fifa_update, {0}.ingested_at)"
_PAST, _FUTURE = (f"{_TIME.format('s')} {sign} {_TIME.format('r')}" for sign in ("<=", ">"))


def _filled_sql(c: str) -> str:
    back = f"(-s.fifa_version, -s.fifa_update, -epoch_us(s.ingested_at), s.{c})"
    ahead = f"(s.fifa_version, s.fifa_update, epoch_us(s.ingested_at), s.{c})"
    return (
        f"coalesce(any_value(r.{c}), arg_min(s.{c}, {back}) FILTER (WHERE s.{c} IS NOT NULL AND {_PAST}), "
        f"arg_min(s.{c}, {ahead}) FILTER (WHERE s.{c} IS NOT NULL AND {_FUTURE})) AS {c}"
    )


FILL_MISSING_RATINGS_SQL = f"""
WITH parsed AS ({PARSED_PLAYERS_SQL}),
r AS (SELECT *, row_number() OVER () AS id FROM parsed WHERE label_position IN ({', '.join(map(repr, CLASSES))})),
filled AS (
  SELECT r.player_id, r.fifa_version, r.fifa_update, {', '.join(map(_filled_sql, FEATURES))}, r.label_position, any_value({_GAPS}) AS filled_columns
  FROM r JOIN parsed AS s ON r.player_id = s.player_id
  GROUP BY r.id, r.player_id, r.fifa_version, r.fifa_update, r.label_position)
SELECT * FROM filled WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}
"""


def _first_sql(sign: str) -> str:
    order = f"list_sort([{{'s': {sign}standings[i], 'i': i}} for i in range(1, {len(FEATURES) + 1})])[1:{NAMED_RATINGS}]"
    return f"CASE WHEN peers > 0 THEN [{FEATURES}[t.i] for t in {order}] ELSE [] END"


PLAYER_STRENGTHS_SQL = f"""
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, fifa_version ORDER BY fifa_update DESC) AS place
                 FROM ({UPSERT_PREPARED_PLAYERS_SQL}) AS k) AS n WHERE place = 1),
compared AS (
  SELECT a.player_id, a.fifa_version, a.fifa_update, a.label_position, count(b.player_id) AS peers,
    [{', '.join(f'sum(sign(a.{c} - b.{c}))' for c in FEATURES)}] AS standings
  FROM newest a LEFT JOIN newest b
    ON a.fifa_version = b.fifa_version AND a.label_position = b.label_position AND a.player_id <> b.player_id
  GROUP BY ALL)
SELECT player_id, fifa_version, fifa_update, label_position, peers, {_first_sql('-')} AS strengths, {_first_sql('')} AS weaknesses
FROM compared
"""

TEAM_STRENGTHS_SQL = f"""
WITH parsed AS ({PARSED_PLAYERS_SQL.replace('SELECT ', f"SELECT club_team_id, league_id, {sql_rating('overall')} AS overall, ", 1)}),
usable AS (
  SELECT *, CASE WHEN primary_position = 'GK' THEN '{GOALKEEPER_CLASS}' ELSE label_position END AS class FROM parsed
  WHERE club_team_id IS NOT NULL AND league_id IS NOT NULL AND overall IS NOT NULL
    AND (primary_position = 'GK' OR label_position <> 'Undefined')),
counted AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY player_id, fifa_version
    ORDER BY fifa_update DESC, ingested_at DESC, club_team_id, league_id, class, overall) AS place FROM usable) AS u WHERE place = 1),
clubs AS (
  SELECT k.*, c.class, (SELECT count(*) FROM counted x WHERE (x.fifa_version, x.league_id, x.club_team_id, x.class) = (k.fifa_version, k.league_id, k.club_team_id, c.class)) AS players,
    (SELECT avg(overall) FROM counted x WHERE (x.fifa_version, x.league_id, x.club_team_id, x.class) = (k.fifa_version, k.league_id, k.club_team_id, c.class)) AS mean_overall
  FROM (SELECT DISTINCT fifa_version, league_id, club_team_id FROM counted) AS k, (SELECT unnest({TEAM_CLASSES}) AS class) AS c),
leagues AS (SELECT fifa_version, league_id, class, avg(overall) AS league_mean FROM counted GROUP BY ALL)
SELECT fifa_version, league_id, club_team_id, class AS position_class, players, mean_overall, league_mean,
  CASE WHEN players > 0 THEN CAST(1 + (
    SELECT count(*) FROM clubs o WHERE o.fifa_version = c.fifa_version AND o.league_id = c.league_id AND o.class = c.class
      AND o.mean_overall > c.mean_overall) AS INTEGER) END AS league_rank
FROM clubs c LEFT JOIN leagues USING (fifa_version, league_id, class)
"""
