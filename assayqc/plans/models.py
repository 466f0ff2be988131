"""Analytics beyond counting: forecasts, anomalies, a risk model and clusters.

All of them are distributed Spark jobs: closed-form least squares from
per-group sums, window baselines over gap-free daily series, Spark ML
pipelines (logistic regression, k-means) on per-plate and per-instrument
features, and label propagation on the code co-occurrence graph by joins.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayqc.functions.columns import plate_id, test_day, trimmed_codes
from assayqc.operators.counting import count_wells
from assayqc.operators.joins import lookup_join
from assayqc.operators.ordering import first_per_key
from assayqc.plans.code_list import code_cooccurrence
from assayqc.plans.metrics import daily_instrument_series, dated
from assayqc.plans.plate import attach_site_names, enrich_instruments
from assayqc.session import checkpoint_root
from assayqc.sources.tables import read_table

# Spike detection: trailing baseline length, minimum history, z-score and count thresholds.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
SPIKE_Z = 3.0
MIN_SPIKE_ERRORS = 3
# Clustering and community parameters.
DEFAULT_CLUSTERS = 6
MIN_JACCARD = 0.05
SEED = 7
# Share of plates held out to measure the risk model (by a hash of the plate id).
HOLDOUT_SHARE = 0.2


# ---------------------------------------------------------------- forecast

def monthly_model_site_rates(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Well error percentage per (model, site name, month), dated rows only."""
    rows = attach_site_names(enrich_instruments(dated(activity), instruments), sites)
    out = count_wells(rows, ["instrument_model", "supplier_site_name", "month"],
                      {"error_wells": F.col("error_count") > 0})
    return out.withColumn("percentage", F.col("error_wells") * F.lit(100.0) / F.col("wells"))


def error_rate_forecast(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Next month's error percentage per model and site from a least-squares trend over past months.

    The trend is fitted per group in closed form from five sums (n, sum t,
    sum y, sum t^2, sum t*y, with t the month number), so the fit is one
    aggregation. A group with one month forecasts its last value. Forecasts
    are clipped to 0..100. Every group is forecast for the same month, the one
    after the latest in the log, however long ago its own last month was.
    """
    latest = F.lit(dated(activity).agg(F.max("month")).first()[0]).cast("date")
    rates = monthly_model_site_rates(activity, instruments, sites).withColumn(
        "t", (F.year("month") * 12 + F.month("month")).cast("double"))
    keys = ["instrument_model", "supplier_site_name"]
    sums = rates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("history_months"), F.sum("t").alias("st"), F.sum("percentage").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("percentage")).alias("sty"),
        F.max_by("percentage", "month").alias("last_percentage"))
    n = F.col("history_months")
    den = n * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (n * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / n)
    next_t = (F.year(latest) * 12 + F.month(latest) + 1).cast("double")
    forecast = F.when(n >= 2, F.col("intercept") + F.col("slope") * next_t).otherwise(F.col("last_percentage"))
    return fitted.select(*keys, F.add_months(latest, 1).alias("forecast_month"), "history_months",
                         "last_percentage", "slope",
                         F.least(F.lit(100.0), F.greatest(F.lit(0.0), forecast)).alias("forecast_percentage"))


# ---------------------------------------------------------------- spikes

def error_spike_detection(activity: DataFrame, baseline_days: int = BASELINE_DAYS, z: float = SPIKE_Z,
                          min_errors: int = MIN_SPIKE_ERRORS) -> DataFrame:
    """Instrument days whose error wells stand out against the instrument's own recent baseline.

    The baseline of a day is the mean and standard deviation of the
    instrument's daily error wells over the ``baseline_days`` days before it,
    zero-activity days included. A day is flagged when it has at least
    ``MIN_BASELINE_DAYS`` days of baseline, at least ``min_errors`` error
    wells and a z-score of at least ``z`` (a flat baseline counts any excess).
    """
    series = daily_instrument_series(activity)
    w = Window.partitionBy("instrument_id").orderBy("day").rowsBetween(-baseline_days, -1)
    scored = (series.withColumn("baseline_days", F.count(F.lit(1)).over(w))
              .withColumn("baseline_mean", F.avg("error_wells").over(w))
              .withColumn("baseline_std", F.coalesce(F.stddev_pop("error_wells").over(w), F.lit(0.0))))
    excess = F.col("error_wells") - F.col("baseline_mean")
    score = F.when(F.col("baseline_std") > 0, excess / F.col("baseline_std")).otherwise(
        F.when(excess > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
    return (scored.withColumn("z_score", score)
            .where((F.col("baseline_days") >= MIN_BASELINE_DAYS) & (F.col("error_wells") >= min_errors)
                   & (F.col("z_score") >= z))
            .select("instrument_id", "day", "wells", "error_wells", "baseline_mean", "baseline_std", "z_score"))


# ---------------------------------------------------------------- plate risk model

def plate_features(activity: DataFrame, instruments: DataFrame, sites: DataFrame, test_types: DataFrame) -> DataFrame:
    """One row per plate: its size, features of its first row and whether any well logged an error."""
    rows = activity.select(plate_id().alias("plate_id"), "log_seq", "instrument_id", "test_type_id",
                           test_day().alias("day"), (F.col("error_count") > 0).alias("hit"))
    plates = rows.groupBy("plate_id").agg(
        F.min_by("instrument_id", "log_seq").alias("instrument_id"),
        F.min_by("test_type_id", "log_seq").alias("test_type_id"),
        F.min_by("day", "log_seq").alias("day"),
        F.count_distinct("log_seq").alias("wells"),
        F.max(F.coalesce(F.col("hit"), F.lit(False)).cast("int")).cast("double").alias("label"))
    # One registration per instrument (the first model and site in stored order) keeps one row per plate.
    plates = attach_site_names(enrich_instruments(plates, first_per_key(instruments, "instrument_id", "stored_pos")),
                               first_per_key(sites, "supplier_site_id", "stored_pos"))
    plates = lookup_join(plates, test_types.select("test_type_id", "test_type_psm"), "test_type_id")
    return plates.select(
        "plate_id", "label", *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in
                               ("instrument_id", "instrument_model", "supplier_site_name", "test_type_psm")],
        *[F.coalesce(part("day").cast("string"), F.lit("unknown")).alias(name)
          for name, part in (("month_of_year", F.month), ("weekday", F.dayofweek))],
        F.log1p("wells").alias("log_wells"))


def plate_error_risk_model(activity: DataFrame, instruments: DataFrame, sites: DataFrame,
                           test_types: DataFrame) -> DataFrame:
    """Train a logistic model of "plate logs any error" and score every plate.

    Categorical features (instrument, model, site, assay group, month of
    year, weekday) are indexed and one-hot encoded, next to the plate's size
    (log of wells read); a fifth of the plates,
    chosen by a hash of the plate id, is held out. Returns every plate with
    its split, label and predicted error probability.
    """
    checkpoint_root(activity.sparkSession)
    feats = plate_features(activity, instruments, sites, test_types).withColumn(
        "split", F.when((F.abs(F.xxhash64("plate_id")) % 1000) < int(HOLDOUT_SHARE * 1000), F.lit("test"))
        .otherwise(F.lit("train"))).checkpoint()
    cats = ["instrument_id", "instrument_model", "supplier_site_name", "test_type_psm", "month_of_year", "weekday"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_wells"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select("plate_id", "split", "label",
                         F.get(vector_to_array("probability"), 1).alias("error_probability"))


# ---------------------------------------------------------------- instrument clusters

def instrument_error_profile_clusters(activity: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = SEED) -> DataFrame:
    """Cluster plate instruments by the shares of their error wells per code (k-means).

    Profiles are dense vectors over the codes seen in error wells, built with
    array functions per instrument (no per-row Python). Returns each
    instrument's cluster, error wells and most frequent code.
    """
    hits = activity.where((F.col("error_count") > 0) & F.col("error_type_id").isNotNull())
    checkpoint_root(activity.sparkSession)
    counts = count_wells(hits, ["instrument_id", "error_type_id"], total="n").checkpoint()
    codes = counts.select("error_type_id").distinct()
    code_index = codes.select("error_type_id", (F.row_number().over(Window.orderBy("error_type_id")) - 1)
                              .alias("code_ix"))
    width = code_index.count()
    indexed = counts.join(code_index, "error_type_id")
    per_instrument = indexed.groupBy("instrument_id").agg(
        F.sum("n").alias("error_wells"),
        F.map_from_entries(F.collect_list(F.struct("code_ix", "n"))).alias("m"),
        F.max_by("error_type_id", F.struct("n", F.col("error_type_id"))).alias("top_code"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                          lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double") / F.col("error_wells"))
    data = per_instrument.withColumn("features", array_to_vector(profile))
    n_instruments = data.count()
    model = KMeans(k=max(1, min(k, n_instruments)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(data)
    return model.transform(data).select("instrument_id", "cluster", "error_wells", "top_code")


# ---------------------------------------------------------------- code communities

def code_edges(activity: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Co-occurrence edges weighted by Jaccard similarity of the codes' test sets.

    Jaccard = tests with both / tests with either; edges under ``min_jaccard``
    are dropped, so a code that appears everywhere does not glue every
    community together.
    """
    pairs = code_cooccurrence(activity)
    per_code = (activity.select("log_seq", F.explode(trimmed_codes()).alias("code")).distinct()
                .groupBy("code").agg(F.count(F.lit(1)).alias("n")))
    a = per_code.select(F.col("code").alias("code_a"), F.col("n").alias("na"))
    b = per_code.select(F.col("code").alias("code_b"), F.col("n").alias("nb"))
    weighted = pairs.join(a, "code_a").join(b, "code_b").withColumn(
        "w", F.col("tests") / (F.col("na") + F.col("nb") - F.col("tests")))
    return weighted.where(F.col("w") >= min_jaccard).select("code_a", "code_b", "tests", "w")


def settle_communities(codes: DataFrame, edges: DataFrame) -> DataFrame:
    """(code, label) by label propagation that ends by itself.

    A code wants the label with the greatest edge weight among its neighbours (ties to the smaller label), if that
    outweighs the neighbours it shares a label with. All codes change at once, but where one of two neighbours wants the
    label that the other is about to leave, only the one whose turn it is, by a hash, does. So the weight of edges within
    communities grows in every round, and in the end no code wants another label. Weights are counted in billionths,
    which makes sums exact. Labels and edges stay tables; only whether a round changed anything reaches the driver.
    """
    checkpoint_root(codes.sparkSession)
    weight = F.round(F.col("w") * 1e9).cast("long").alias("weight")
    near = (edges.select(F.col("code_a").alias("code"), F.col("code_b").alias("other"), weight)
            .unionByName(edges.select(F.col("code_b").alias("code"), F.col("code_a").alias("other"), weight))).checkpoint()
    labels = codes.select("code", F.col("code").alias("label")).checkpoint()
    for turn in count():
        votes = (near.join(labels.withColumnRenamed("code", "other"), "other")
                 .groupBy("code", "label").agg(F.sum("weight").alias("votes")))
        wishes = (votes.join(labels.withColumnRenamed("label", "own"), "code").groupBy("code", "own")
                  .agg(F.min(F.struct((-F.col("votes")).alias("against"), "label")).alias("best"),
                       F.sum(F.when(F.col("label") == F.col("own"), F.col("votes")).otherwise(0)).alias("held"))
                  .where(-F.col("best.against") > F.col("held"))
                  .select("code", "own", F.col("best.label").alias("wish"),
                          F.struct(F.xxhash64("code", F.lit(turn)), "code").alias("place")).checkpoint())
        if wishes.isEmpty():
            return labels
        others = wishes.toDF("other", "left", "taken", "first")
        waiting = (near.join(wishes, "code").join(others, "other")
                   .where("first < place and (wish = left or taken = own)").select("code").distinct())
        labels = (labels.join(wishes.join(waiting, "code", "left_anti"), "code", "left")
                  .select("code", F.coalesce("wish", "label").alias("label")).checkpoint())


def error_code_communities(activity: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Communities of codes that fail together, by label propagation on the co-occurrence graph.

    Edges join codes that appear in the same tests, weighted by Jaccard
    similarity (:func:`code_edges`). Codes without a strong enough edge form
    their own community.
    """
    codes = activity.select(F.explode(trimmed_codes()).alias("code")).distinct()
    labels = settle_communities(codes, code_edges(activity, min_jaccard))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(F.col("code").alias("error_type_id"),
                                              F.col("label").alias("community"), "community_size")


# ---------------------------------------------------------------- folder entry points

def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def error_rate_forecast_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_rate_forecast(*_t(spark, folder, "plate_activity", "instrument_master", "site"))


def error_spike_detection_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_spike_detection(*_t(spark, folder, "plate_activity"))


def plate_error_risk_model_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plate_error_risk_model(*_t(spark, folder, "plate_activity", "instrument_master", "site", "test_type"))


def instrument_error_profile_clusters_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_error_profile_clusters(*_t(spark, folder, "plate_activity"))


def error_code_communities_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_code_communities(*_t(spark, folder, "list_activity"))
