"""Next-day solar energy and rain probability forecasts from each site's weather through the current evening."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, when

from tilth.functions.agronomy import WET_DAY_MM
from tilth.functions.clock import HOURS_PER_DAY, epoch_to_hour
from tilth.functions.numbers import floor_at_zero, round_for_comparison
from tilth.functions.units import WATT_HOURS_PER_KWH
from tilth.models.fitting import TRAIN_BEFORE, EvaluationResult, fit, score
from tilth.operators.readings import read_readings, summarise_days
from tilth.operators.sequences import calendar_window
from tilth.workspace import materialise

VARIABLES = (
    "precipitation",
    "relative_humidity_2m",
    "cloud_cover",
    "pressure_msl",
    "radiation",
)
EVENING_HOUR = 18
RECENT_DAYS = 14
STANDARD_PRESSURE_HPA = 1013.25

# Features that indicate a change in the weather. A trend is the evening mean minus the daily mean.
WEATHER_FEATURES = (
    "wet_today",
    "cloud",
    "cloud_anomaly",
    "cloud_trend",
    "humidity_trend",
    "pressure",
    "pressure_trend",
)


def build_forecast_examples(readings: DataFrame) -> DataFrame:
    """Build one example per site and day, with ``energy_kwh`` and ``wet`` labels and the previous day's features."""

    def evening_trend(variable: str) -> Column:
        return avg(when(epoch_to_hour() >= EVENING_HOUR, col(variable))) - avg(variable)

    daily_summaries = summarise_days(
        readings,
        cloud=avg("cloud_cover"),
        pressure=avg("pressure_msl") - STANDARD_PRESSURE_HPA,
        cloud_trend=evening_trend("cloud_cover"),
        humidity_trend=evening_trend("relative_humidity_2m"),
        pressure_trend=evening_trend("pressure_msl"),
    )
    energy = col("radiation") / WATT_HOURS_PER_KWH
    full_day_energy = when(col("radiation_hours") == HOURS_PER_DAY, energy)
    is_wet = (round_for_comparison("precipitation") >= WET_DAY_MM).cast("int")
    recent_window = calendar_window(1 - RECENT_DAYS, 0, "site_id")
    next_day_window = calendar_window(1, 1, "site_id")
    return daily_summaries.select(
        "site_id",
        date_add("date", 1).alias("date"),
        F.max(full_day_energy).over(next_day_window).alias("energy_kwh"),
        F.max(is_wet).over(next_day_window).alias("wet"),
        full_day_energy.alias("previous_kwh"),
        is_wet.alias("wet_today"),
        F.max(energy).over(recent_window).alias("best_recent_kwh"),
        avg(full_day_energy).over(recent_window).alias("mean_recent_kwh"),
        avg(is_wet).over(recent_window).alias("recent_wet_share"),
        (col("cloud") - avg("cloud").over(recent_window)).alias("cloud_anomaly"),
        "relative_humidity_2m",
        "cloud",
        "cloud_trend",
        "humidity_trend",
        "pressure",
        "pressure_trend",
    )


def forecast_solar(
    readings: DataFrame, train_before: date = TRAIN_BEFORE
) -> EvaluationResult:
    """Predict kWh/m² for each complete day from ``train_before`` on. The baseline is the previous day's value."""
    examples = materialise(
        build_forecast_examples(readings).dropna(subset=["energy_kwh", "previous_kwh"])
    )
    # Clouds block a fraction of the radiation, so scale each feature by the estimated clear-sky energy.
    scaled = {
        f"scaled_{feature}": col(feature) * col("best_recent_kwh")
        for feature in WEATHER_FEATURES
    }
    examples = examples.withColumns(scaled)
    is_train = col("date") < train_before
    model = fit(
        examples.filter(is_train),
        ["previous_kwh", "best_recent_kwh", "mean_recent_kwh", *scaled],
        "energy_kwh",
    )
    forecasts = examples.filter(~is_train).select(
        "site_id",
        "date",
        "energy_kwh",
        "previous_kwh",
        floor_at_zero(model).alias("predicted_kwh"),
    )
    return score(
        forecasts,
        forecasts,
        "root mean squared error",
        "energy_kwh",
        "predicted_kwh",
        col("previous_kwh"),
    )


def forecast_rain(
    readings: DataFrame, train_before: date = TRAIN_BEFORE
) -> EvaluationResult:
    """Predict the wet-day probability for each day from ``train_before`` on. The baseline is the training base rate."""
    examples = materialise(
        build_forecast_examples(readings).dropna(subset=["wet", "wet_today"])
    )
    train_df = examples.filter(col("date") < train_before)
    model = fit(
        train_df,
        ["recent_wet_share", "relative_humidity_2m", *WEATHER_FEATURES],
        "wet",
        probability=True,
    )
    forecasts = examples.filter(col("date") >= train_before).select(
        "site_id", "date", "wet", model.alias("probability")
    )
    return score(
        forecasts,
        forecasts,
        "Brier score",
        "wet",
        "probability",
        train_df.agg(avg("wet")).scalar(),
    )


def next_day_solar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's next-day solar energy from 1970 on, using a model trained on earlier years."""
    return forecast_solar(read_readings(spark, data_dir, *VARIABLES)).predictions


def next_day_rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's next-day rain probability from 1970 on, using a model trained on earlier years."""
    return forecast_rain(read_readings(spark, data_dir, *VARIABLES)).predictions
