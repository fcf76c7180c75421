"""Daily, monthly and seasonal crop and solar features for the warehouse.

``keys`` are the columns that identify a series: ``("site_id",)`` for a multi-site table, or
empty to treat all rows as a single site's series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lpad, month, stddev_samp, when

from tilth.functions.agronomy import (
    BASE_TEMPERATURE,
    GROWING_SEASON,
    HEAT_THRESHOLD,
    Season,
    degree_days,
    is_heat_stressed,
)
from tilth.functions.numbers import (
    min_max_index,
    round_for_comparison,
    coefficient_of_variation,
)
from tilth.operators.projection import with_series_statistics

# The hourly variables needed for the monthly and seasonal totals, and those needed for the full daily table.
TOTALLED_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
)
FEATURE_VARIABLES = (
    *TOTALLED_VARIABLES,
    "relative_humidity_2m",
    "wind_speed_10m",
    "soil_temperature_6cm",
)

# The columns of the daily table, and those summed in the monthly and seasonal tables.
DAILY_COLUMNS = (
    "date",
    "temperature_2m",
    "max_temperature",
    "min_temperature",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "soil_temperature_6cm",
    "wind_speed_10m",
    "GDD",
    "heat_stress",
    "soil_moisture_index",
    "drought_index",
    "total_solar_radiation",
    "radiation_efficiency",
    "month",
    "year",
)
MONTHLY_TOTALS = ("GDD", "precipitation", "sunshine_duration", "direct_radiation")
SEASONAL_TOTALS = (*MONTHLY_TOTALS, "diffuse_radiation")


@dataclass(frozen=True)
class FeatureSettings:
    """Thresholds, unit conversions and growing season for the warehouse tables.

    The default radiation factor converts a daily *mean* in W/m² to MJ/m², but the
    tables apply it to the daily *sum*, which gives 24 times the energy. Set 0.0036 for MJ/m².
    The default precipitation divisor gives centimetres. Staged values are used as is, unless ``usual_units``
    is set, which converts temperature, precipitation and wind speed according to their unit columns.
    """

    base_temperature: float = BASE_TEMPERATURE
    heat_threshold: float = HEAT_THRESHOLD
    radiation_factor: float = 0.0864
    precipitation_divisor: float = 10.0
    season: Season = GROWING_SEASON
    usual_units: bool = False


DEFAULT_SETTINGS = FeatureSettings()


def compute_daily_features(
    daily_summaries: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert daily summaries to warehouse units and add the features that depend on a single day only."""
    direct = col("direct_radiation") * settings.radiation_factor
    diffuse = col("diffuse_radiation") * settings.radiation_factor
    sunshine = col("sunshine_duration")
    return compute_crop_features(daily_summaries, settings).withColumns(
        {
            "direct_radiation": direct,
            "diffuse_radiation": diffuse,
            "total_solar_radiation": direct + diffuse,
            "radiation_efficiency": when(
                round_for_comparison(sunshine) > 0, (direct + diffuse) / sunshine
            ).otherwise(0.0),
            "month": month("date").cast("string"),
            "year": _format_year(F.year("date")),
        }
    )


def compute_crop_features(
    daily_summaries: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the subset of ``compute_daily_features`` that depends only on temperature and precipitation."""
    return daily_summaries.withColumns(
        {
            "precipitation": col("precipitation") / settings.precipitation_divisor,
            "GDD": degree_days(settings.base_temperature),
            "heat_stress": is_heat_stressed(settings.heat_threshold).cast("int"),
        }
    )


def with_scaled_indices(
    df: DataFrame, keys: Sequence[str], **source_cols: str
) -> DataFrame:
    """Add each named index by min-max scaling its source column within each series."""
    bounds = {}
    for index, source in source_cols.items():
        bounds.update({f"{index}_low": F.min(source), f"{index}_high": F.max(source)})
    indices = {
        index: min_max_index(source, f"{index}_low", f"{index}_high")
        for index, source in source_cols.items()
    }
    return with_series_statistics(df, keys, **bounds).withColumns(indices).drop(*bounds)


def daily_table(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the daily table.

    Two legacy column names are misleading: ``soil_moisture_index`` scales soil *temperature*, and
    ``drought_index`` is high on *wet* days.
    """
    indexed = with_scaled_indices(
        features,
        keys,
        soil_moisture_index="soil_temperature_6cm",
        drought_index="precipitation",
    )
    return indexed.select(*keys, *DAILY_COLUMNS)


def monthly_table(
    features: DataFrame, keys: Sequence[str], **further: Column
) -> DataFrame:
    """Build the monthly table: totals over the observed days, plus any aggregates passed in ``further``."""
    extra_aggregates = [expr.alias(name) for name, expr in further.items()]
    return features.groupBy(*keys, "year", "month").agg(
        *_sum_columns(MONTHLY_TOTALS), *extra_aggregates
    )


def seasonal_table(
    features: DataFrame, keys: Sequence[str], season: Season = GROWING_SEASON
) -> DataFrame:
    """Build the seasonal table: each season's totals and its rainfall relative to the other seasons.

    ``rainfall_variability`` describes the whole series and is the same on all its rows.
    """
    season_totals = (
        features.filter(season.holds("date"))
        .groupBy(*keys, _format_year(season.year("date")).alias("year"))
        .agg(*_sum_columns(SEASONAL_TOTALS))
    )
    rain = col("precipitation")
    totals_with_stats = with_series_statistics(
        season_totals,
        keys,
        driest=F.min(rain),
        wettest=F.max(rain),
        usual=avg(rain),
        spread=stddev_samp(rain),
    )
    return totals_with_stats.select(
        *season_totals.columns,
        coefficient_of_variation("spread", "usual").alias("rainfall_variability"),
        min_max_index(rain, "driest", "wettest").alias("drought_index"),
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _format_year(year: Column) -> Column:
    return lpad(year.cast("string"), 4, "0")
