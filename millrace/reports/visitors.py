"""Visitor reports: identity resolution, cohort retention and payment propensity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    nullif,
    right,
    struct,
    weekday,
)

from millrace.events import with_event_time
from millrace.functions.campaign import entrance_uri, utm_tag
from millrace.functions.casts import flag
from millrace.operators.graph import connected_components
from millrace.operators.joins import sum_by_keys, join_null_safe
from millrace.session import materialize
from millrace.sources.tables import read_dataset

# Funnel steps from browsing to renting. A visitor's event count for each is a model feature.
JOURNEY_EVENT_TYPES = (
    "home_page_viewed",
    "search_results_viewed",
    "listing_page_viewed",
    "photo_gallery_opened",
    "listing_favorited",
    "visit_scheduled",
    "offer_submitted",
)

# Visitors whose id ends in one of these digits are held out of training for model evaluation.
HOLDOUT_DIGITS = ("0", "5")


def identity_groups(raw_df: DataFrame) -> DataFrame:
    """Assign each device to a group of devices transitively linked by shared accounts.

    Each device is linked to its account's minimum device id rather than to every other device, so
    the edge count stays linear even for an account with millions of devices.
    """
    user_id = nullif("user_id", lit("")).alias("user_id")
    device_users_df = materialize(
        raw_df.where("device_id <> ''").select("device_id", user_id).distinct()
    )
    links_df = device_users_df.dropna()
    min_devices_df = links_df.groupBy("user_id").agg(F.min("device_id").alias("anchor"))
    edges_df = join_null_safe(links_df, min_devices_df, ["user_id"]).select(
        "device_id", "anchor"
    )
    components_df = connected_components(edges_df.toDF("source", "target"))

    # Count each account once, on its minimum device id.
    devices_df = sum_by_keys(
        ["node"],
        device_users_df.select(col("device_id").alias("node")),
        min_devices_df.select(col("anchor").alias("node"), lit(1).alias("accounts")),
    )
    members_df = materialize(
        devices_df.join(components_df, "node", "left").select(
            col("node").alias("device_id"),
            coalesce("component", "node").alias("group_id"),
            "accounts",
        )
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        count("*").alias("device_count"), F.sum("accounts").alias("user_count")
    )
    return join_null_safe(members_df.drop("accounts"), group_sizes_df, ["group_id"])


def weekly_retention(raw_df: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts based on each visitor's first week and UTM source.

    Weeks start on Monday. Ties for the first event are broken by the minimum source. Each visitor
    is pre-aggregated to their first event and set of active weeks before the shuffle.
    """
    week_start = date_sub("event_date", weekday("event_date"))
    source = utm_tag(entrance_uri(col("user_properties")), "source")
    first_event = struct(
        "ts_event", source.alias("first_source"), week_start.alias("cohort_week")
    )
    cohort_keys = ("cohort_week", "first_source")
    return (
        with_event_time(raw_df.where("uuid IS NOT NULL AND amplitude_id IS NOT NULL"))
        .groupBy("amplitude_id")
        .agg(F.min(first_event).alias("first"), collect_set(week_start).alias("weeks"))
        .select("first.*", explode("weeks").alias("week"))
        .groupBy(
            *cohort_keys,
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .count()
        .select(
            *cohort_keys,
            "week_number",
            # Every visitor is active in their cohort's first week, so the max is the cohort size.
            F.max("count").over(Window.partitionBy(*cohort_keys)).alias("cohort_size"),
            col("count").alias("active_visitors"),
        )
        .withColumn("retention_rate", col("active_visitors") / col("cohort_size"))
    )


def build_visitor_features(raw_df: DataFrame) -> DataFrame:
    """Build each visitor's ``features``, paying ``label`` (null if unknown) and holdout flag."""
    step_counts = (count_if(col("event_type") == step) for step in JOURNEY_EVENT_TYPES)
    signed_in = count_if(col("user_id") != "") > 0
    features = array(
        *map(log1p, step_counts), log1p(count("*")), signed_in.cast("double")
    )
    return (
        raw_df.where("amplitude_id IS NOT NULL")
        .groupBy("amplitude_id")
        .agg(bool_or(flag(col("paying"))).alias("label"), features.alias("features"))
        .withColumn("held_out", right("amplitude_id", lit(1)).isin(*HOLDOUT_DIGITS))
    )


def predict_payment_propensity(raw_df: DataFrame) -> DataFrame:
    """Predict each visitor's probability of paying with a logistic regression on their behaviour.

    Trains on labelled visitors outside the holdout set. If the training set does not contain both
    classes, no model is fitted and every visitor gets the Laplace-smoothed payer rate.
    """
    visitors_df = materialize(build_visitor_features(raw_df))
    train_df = visitors_df.where("label IS NOT NULL AND NOT held_out")
    train_count, payer_count = train_df.agg(count("*"), count_if("label")).first()
    if 0 < payer_count < train_count:
        features = col("features")
        vectorized_df = train_df.select(
            col("label").cast("double"), array_to_vector(features)
        )
        # L2 regularization of 1/n is equivalent to a unit normal prior on each standardised weight.
        estimator = LogisticRegression(regParam=1 / train_count, tol=1e-4)
        model = estimator.fit(vectorized_df.toDF("label", "features"))
        terms = (
            features[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        score = lit((payer_count + 1) / (train_count + 2))
    return visitors_df.select("amplitude_id", "label", "held_out", score.alias("score"))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's identity group for the raw events in ``data_dir``."""
    return identity_groups(read_dataset(spark, data_dir, "raw_events"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly visitor retention for the raw events in ``data_dir``."""
    return weekly_retention(read_dataset(spark, data_dir, "raw_events"))


def paying_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visitor's payment propensity for the raw events in ``data_dir``."""
    return predict_payment_propensity(read_dataset(spark, data_dir, "raw_events"))
