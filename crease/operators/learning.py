"""Models learned from the ball fact with Spark ML.

Features are built with DataFrame aggregates and windows over innings and
written once as a reliable checkpoint, so the estimators' many passes read
the features instead of recomputing them; training and scoring are Spark
ML estimators, distributed over the rows.
Matches are split into training and held-out sets by a hash of the match
id, so every ball of a match falls on one side and the split is the same on
every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import DEATH, MIDDLE, POWERPLAY
from crease.session import checkpoint_dir

HELD_OUT_PERCENT = 20
SEED = 7


def split_of(match_id) -> F.Column:
    """'train' or 'test' by a hash of the match id (about 20% held out)."""
    bucket = F.pmod(F.xxhash64(match_id), F.lit(100))
    return F.when(bucket < HELD_OUT_PERCENT, "test").otherwise("train")


def _innings_order():
    return (Window.partitionBy("match_id", "inning").orderBy("over_num", "ball_num")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def chase_states(balls: DataFrame, dim_match: DataFrame, innings: DataFrame) -> DataFrame:
    """The match state after every second-innings ball of decided matches.

    Target is one more than the first-innings runs; the label is whether
    the side batting second won.
    """
    first = (innings.where(F.col("inning") == 1).groupBy("match_id")
             .agg((F.sum("total_runs") + 1).alias("target")))
    result = dim_match.where(F.col("winner").isNotNull()).select("match_id", "winner")
    second = balls.where((F.col("inning") == 2) & F.col("batting_team").isNotNull())
    legal = (~F.col("is_wide") & ~F.col("is_no_ball")).cast("int")
    w = _innings_order()
    states = (second.select("match_id", "inning", "over_num", "ball_num", "batting_team",
                            F.sum("total_runs").over(w).alias("runs"),
                            F.sum(F.col("is_wicket").cast("int")).over(w).alias("wickets"),
                            F.sum(legal).over(w).alias("legal_balls"))
              .join(first, "match_id").join(result, "match_id"))
    return states.select(
        "match_id", "over_num", "ball_num",
        (F.col("target") - F.col("runs")).cast("double").alias("runs_needed"),
        (F.lit(120) - F.col("legal_balls")).cast("double").alias("balls_left"),
        (F.lit(10) - F.col("wickets")).cast("double").alias("wickets_left"),
        F.try_divide(F.col("runs") * 6.0, F.col("legal_balls")).alias("run_rate"),
        (F.col("winner") == F.col("batting_team")).cast("double").alias("label"),
        split_of(F.col("match_id")).alias("split"))


def win_probability_model(balls: DataFrame, dim_match: DataFrame, innings: DataFrame) -> DataFrame:
    """Chasing side's win probability after each second-innings ball.

    A logistic regression on runs needed, balls left, wickets left and the
    current run rate, trained on the training matches; every state is
    scored, held-out ones marked ``split = 'test'``.
    """
    checkpoint_dir(balls.sparkSession)
    features = ["runs_needed", "balls_left", "wickets_left", "run_rate"]
    states = (chase_states(balls, dim_match, innings).fillna(0.0, ["run_rate"])
              .dropna(subset=features + ["label"])).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(states.where(F.col("split") == "train"))
    scored = model.transform(states)
    return scored.select("match_id", "over_num", "ball_num", *features,
                         vector_to_array("probability")[1].alias("win_probability"),
                         F.col("label").cast("boolean").alias("chaser_won"), "split")


def chase_features() -> dict[str, F.Column]:
    """What the chance of a chase depends on, from runs needed, balls left and wickets left."""
    needed, balls = F.col("runs_needed").cast("double"), F.greatest(F.col("balls_left"), F.lit(0)).cast("double")
    return {"runs_needed": needed, "balls_left": balls, "wickets_left": F.col("wickets_left").cast("double"),
            "pressure": needed / F.sqrt(balls + 1), "reached": (needed <= 0).cast("double")}


def fit_chase_chance(states: DataFrame) -> dict[str, float]:
    """Weights of a logistic regression on chase states with their outcome (``label``).

    The few weights are all of the model, so they can be noted beside tables
    scored with them.  Without any state every chance is even.
    """
    features = chase_features()
    checkpoint_dir(states.sparkSession)
    rows = states.select("label", *[c.alias(n) for n, c in features.items()]).dropna().checkpoint(eager=True)
    if rows.isEmpty():
        return dict.fromkeys([*features, "intercept"], 0.0)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001).fit(assembled)
    return dict(zip(features, map(float, model.coefficients))) | {"intercept": float(model.intercept)}


def chase_chance(weights: dict[str, float]) -> F.Column:
    """The chance, 0 to 1, that a chase succeeds."""
    score = sum((F.lit(weights[n]) * c for n, c in chase_features().items()), F.lit(weights["intercept"]))
    return 1 / (1 + F.exp(-score))


def over_states(balls: DataFrame, innings: DataFrame, dim_match: DataFrame) -> DataFrame:
    """First-innings score and wickets at the end of every over, with the final total."""
    overs = (balls.where(F.col("inning") == 1).groupBy("match_id", "over_num")
             .agg(F.sum("total_runs").alias("over_runs"), F.count_if("is_wicket").alias("over_wkts")))
    w = (Window.partitionBy("match_id").orderBy("over_num")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    finals = (innings.where(F.col("inning") == 1).groupBy("match_id")
              .agg(F.sum("total_runs").cast("double").alias("final_total")))
    venues = dim_match.select("match_id", F.coalesce("venue_name", F.lit("unknown")).alias("venue"))
    return (overs.select("match_id", "over_num",
                         F.sum("over_runs").over(w).cast("double").alias("score"),
                         F.sum("over_wkts").over(w).cast("double").alias("wickets"))
            .join(finals, "match_id").join(venues, "match_id")
            .withColumn("overs_done", (F.col("over_num") + 1).cast("double"))
            .withColumn("split", split_of(F.col("match_id"))))


def first_innings_projection(balls: DataFrame, innings: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Projected first-innings total after every over.

    A linear regression on score, wickets, overs done, their interactions
    with the overs left, and the venue (one-hot), trained on the training
    matches.
    """
    states = over_states(balls, innings, dim_match).withColumns({
        "overs_left": F.greatest(F.lit(20.0) - F.col("overs_done"), F.lit(0.0)),
        "rate": F.col("score") / F.col("overs_done"),
    }).withColumns({
        "rate_x_left": F.col("rate") * F.col("overs_left"),
        "wkts_x_left": F.col("wickets") * F.col("overs_left"),
    })
    checkpoint_dir(balls.sparkSession)
    states = states.checkpoint(eager=True)
    numeric = ["score", "wickets", "overs_done", "overs_left", "rate_x_left", "wkts_x_left"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="venue", outputCol="venue_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["venue_ix"], outputCols=["venue_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["venue_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="final_total", regParam=0.1),
    ])
    model = pipe.fit(states.where(F.col("split") == "train"))
    return (model.transform(states)
            .select("match_id", "over_num", "venue", "score", "wickets",
                    F.col("prediction").alias("projected_total"), "final_total", "split"))


def batter_profiles(balls: DataFrame) -> DataFrame:
    """Scoring profile of every batter who faced a ball."""
    g = (balls.where(F.col("batter").isNotNull()).groupBy("batter")
         .agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_runs").alias("runs"),
              F.count_if(F.col("is_boundary_four") | F.col("is_boundary_six")).alias("boundaries"),
              F.count_if((F.col("batsman_runs") == 0) & ~F.col("is_wide")).alias("dots"),
              F.count_if(F.col("phase") == POWERPLAY).alias("pp"),
              F.count_if(F.col("phase") == MIDDLE).alias("mid"),
              F.count_if(F.col("phase") == DEATH).alias("death")))
    share = {"strike_rate": F.col("runs") * 100.0 / F.col("balls"),
             "boundary_share": F.col("boundaries") / F.col("balls"),
             "dot_share": F.col("dots") / F.col("balls"),
             "powerplay_share": F.col("pp") / F.col("balls"),
             "middle_share": F.col("mid") / F.col("balls"),
             "death_share": F.col("death") / F.col("balls")}
    return g.select("batter", "balls", *[v.alias(k) for k, v in share.items()])


PROFILE_FEATURES = ["strike_rate", "boundary_share", "dot_share", "powerplay_share",
                    "middle_share", "death_share"]


def batter_style_clusters(balls: DataFrame, k: int = 4) -> DataFrame:
    """Batters clustered into ``k`` scoring styles by k-means on standardised profiles."""
    checkpoint_dir(balls.sparkSession)
    profiles = batter_profiles(balls).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="style", k=k, seed=SEED),
    ])
    model = pipe.fit(profiles)
    return model.transform(profiles).select("batter", "balls", *PROFILE_FEATURES, "style")
