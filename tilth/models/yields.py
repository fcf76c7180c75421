"""Crop yield prediction from growing-period weather."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from tilth.crops.plantings import with_crop_parameters
from tilth.functions.agronomy import degree_days, is_heat_stressed
from tilth.functions.clock import HOURS_PER_DAY
from tilth.functions.numbers import floor_at_zero, ratio_if_positive
from tilth.functions.units import WATT_HOURS_PER_KWH
from tilth.models.fitting import TRAIN_BEFORE, EvaluationResult, fit, score
from tilth.operators.lookups import join_lookup
from tilth.operators.readings import read_daily_summaries
from tilth.operators.sequences import join_periods
from tilth.sources.tables import read_crops, read_plantings
from tilth.workspace import materialise

# Temperature, rain and radiation improve yield only up to a point. Each feature's effect is
# piecewise linear between these knots and constant outside them.
SPLINE_KNOTS = {
    "ripeness": (0.0, 0.5, 1.0, 2.0),
    "rain_mm_per_day": (0.0, 1.0, 3.0, 6.0, 12.0),
    "solar_kwh_per_day": (0.0, 4.0, 8.0),
    "heat_share": (0.0, 1.0),
}


def build_planting_features(
    plantings: DataFrame, crops: DataFrame, daily_summaries: DataFrame
) -> DataFrame:
    """Compute weather features for each sown planting with a known crop; null without weather or harvest data.

    All features are rates over the observed days, so gaps in the data do not look like a bad season.
    ``ripeness`` is the period's degree days as a fraction of those the crop needs to mature.
    """
    last_day = greatest("sown_on", "harvested_on")
    is_harvested = col("sown_on") <= col("harvested_on")
    sown_plantings = with_crop_parameters(
        plantings.dropna(subset="sown_on"), crops
    ).withColumns({"last_day": last_day, "site_id": when(is_harvested, col("site_id"))})
    ripeness_scale = ratio_if_positive(
        datediff("last_day", "sown_on") + 1, "maturity_gdd"
    )
    heat_stress = when(
        col("temperature_2m").isNotNull(),
        is_heat_stressed(col("heat_threshold")).cast("int"),
    )
    hourly_solar_kwh = (
        try_divide(F.sum("radiation"), F.sum("radiation_hours")) / WATT_HOURS_PER_KWH
    )
    return (
        join_periods(
            sown_plantings, daily_summaries, ["site_id"], "sown_on", "last_day"
        )
        .groupBy("planting_id", "crop_id", "sown_on", "yield_t_ha")
        .agg(
            avg(degree_days(col("base_temperature")) * ripeness_scale).alias(
                "ripeness"
            ),
            (
                HOURS_PER_DAY
                * try_divide(F.sum("precipitation"), F.sum("precipitation_hours"))
            ).alias("rain_mm_per_day"),
            (HOURS_PER_DAY * hourly_solar_kwh).alias("solar_kwh_per_day"),
            avg(heat_stress).alias("heat_share"),
        )
    )


def predict_yields(
    plantings: DataFrame,
    crops: DataFrame,
    daily_summaries: DataFrame,
    train_before: date = TRAIN_BEFORE,
) -> EvaluationResult:
    """Predict the yield of plantings sown from ``train_before`` on. The baseline is the crop's mean yield.

    The model learns a weather-dependent multiplier on that mean. Training pools all crops, so that
    rare crops benefit from the data on common ones.
    """
    features = materialise(build_planting_features(plantings, crops, daily_summaries))
    is_train = col("sown_on") < train_before
    train_mean = avg(when(is_train, col("yield_t_ha")))
    crop_means = features.groupBy("crop_id").agg(train_mean.alias("usual_yield"))
    crop_means = crop_means.withColumn(
        "usual_yield", coalesce("usual_yield", features.agg(train_mean).scalar())
    )
    spline_basis = {
        f"{name}_{index}": when(col(name) < low, low)
        .when(col(name) > high, high)
        .otherwise(col(name))
        for name, knots in SPLINE_KNOTS.items()
        for index, (low, high) in enumerate(pairwise(knots))
    }
    examples = join_lookup(
        features, materialise(crop_means), "crop_id", spread_by="planting_id"
    ).withColumns(
        {**spline_basis, "factor": ratio_if_positive("yield_t_ha", "usual_yield")}
    )
    factor = coalesce(
        fit(
            examples.filter(is_train).dropna(subset="factor"),
            list(spline_basis),
            "factor",
        ),
        lit(1.0),
    )
    test_df = examples.filter(~is_train).withColumn(
        "predicted_yield", floor_at_zero(col("usual_yield") * factor)
    )
    predictions = test_df.select("planting_id", "yield_t_ha", "predicted_yield")
    return score(
        predictions,
        test_df,
        "mean absolute error",
        "yield_t_ha",
        "predicted_yield",
        col("usual_yield"),
    )


def crop_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the yield of each planting from 1970 on, using a model trained on earlier plantings."""
    daily_summaries = read_daily_summaries(
        spark, data_dir, "temperature_2m", "precipitation", "radiation"
    )
    return predict_yields(
        read_plantings(spark, data_dir), read_crops(spark, data_dir), daily_summaries
    ).predictions
