"""The self-calibrating Palmer drought severity index (Palmer, 1965; Wells, Goddard and Hayes, 2004).

Monthly precipitation is compared with the CAFEC (climatically appropriate for existing conditions)
precipitation from a two-layer soil water balance. The departures are weighted to give the Z index and
accumulated into wet and dry spells. The weights and duration factors are calibrated on each site's own
record, regardless of its length, so that about 2% of its months fall below -4 and 2% above +4.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    log10,
    month,
    regr_slope,
    size,
    struct,
    when,
    year,
    zeroifnull,
)

from tilth.functions.agronomy import extraterrestrial_radiation, hargreaves_demand
from tilth.functions.clock import HOURS_PER_DAY, days_in_month, month_index
from tilth.functions.numbers import floor_at_zero, ratio_if_positive
from tilth.operators.lookups import join_salted
from tilth.operators.readings import (
    convert_to_standard_units,
    get_latest_readings,
    summarise_days,
)
from tilth.operators.recurrence import SeriesBatch, map_series
from tilth.operators.sites import with_water_capacity
from tilth.sources.tables import read_hourly, read_sites
from tilth.workspace import materialise

MM_PER_INCH = 25.4
TOPSOIL_MM = 25.4
# Palmer's original duration factors, used when the fit does not yield a positive slope and intercept.
PALMER_SLOPE, PALMER_INTERCEPT = 0.309, 2.691
# The spell lengths, in months, to which the duration factors are fitted.
SPELL_MONTHS = (3, 6, 9, 12, 18, 24, 30, 36, 42, 48)
EXTREME, EXTREME_SHARE = 4.0, 0.02
SPELL_THRESHOLD = 0.5
# Lower bound that prevents trace precipitation from triggering a spell in months with very low variance.
MIN_MEAN_DEPARTURE_MM = 5.0
CALIBRATION_PASSES = 20

DURATION_FACTOR_COLUMNS = ["wet_slope", "wet_intercept", "dry_slope", "dry_intercept"]
_FLOW_COLUMNS = [
    "topsoil",
    "subsoil",
    "evaporation",
    "recharge",
    "runoff",
    "loss",
    "room",
    "stored",
    "possible_loss",
]
# (actual column, potential column, sign) for each term of the CAFEC precipitation.
_WATER_BALANCE_TERMS = (
    ("evaporation", "demand_mm", 1),
    ("recharge", "room", 1),
    ("runoff", "stored", 1),
    ("loss", "possible_loss", -1),
)


def compute_palmer_index(
    days: DataFrame,
    sites: DataFrame,
    soils: DataFrame | None = None,
    pool_districts: bool = False,
) -> DataFrame:
    """Compute the self-calibrating PDSI, returning one row per site and month with readings.

    ``coverage`` is the fraction of the month's hours with a precipitation value; missing hours are imputed
    from the site's mean for that calendar month. Soil moisture carries over sparse months and data gaps,
    but a gap ends a spell. The index is null for sites missing latitude, temperature or precipitation.

    ``calibration_years`` is the number of years in the month's climate normal. Decades are recommended; with
    one year, the month equals its normal and the departure is zero. ``pool_districts`` computes normals per
    district instead of per site. ``pdsi`` is derived from ``z_index`` and the four ``DURATION_FACTOR_COLUMNS``,
    which fall back to Palmer's original values where ``wet_fitted`` or ``dry_fitted`` is false.
    ``calibration_miss`` is the larger absolute error of the site's 2nd and 98th percentiles from -4 and +4.
    """
    months = materialise(_summarise_months(days, with_water_capacity(sites, soils)))
    input_cols = ["precipitation_mm", "demand_mm", "water_capacity_mm"]
    flows = materialise(
        map_series(
            months.dropna(subset=input_cols),
            "site_id",
            "position",
            _compute_water_balance,
            input_cols,
            _FLOW_COLUMNS,
        )
    )
    anomalies = materialise(_with_z_index(flows, pool_districts))
    calibration_input = anomalies.join(_fit_duration_factors(anomalies), "site_id")
    result_cols = ["z_index", "pdsi", "calibration_miss"]
    calibrated = map_series(
        calibration_input,
        "site_id",
        "position",
        _calibrate,
        ["position", "first_z_index", *DURATION_FACTOR_COLUMNS],
        result_cols,
    )
    return months.join(calibrated, ["site_id", "position"], "left").select(
        "site_id",
        "year",
        "month",
        "days",
        "coverage",
        "precipitation_mm",
        "demand_mm",
        "departure_mm",
        *result_cols,
        "calibration_years",
        *DURATION_FACTOR_COLUMNS,
        "wet_fitted",
        "dry_fitted",
    )


def palmer_drought_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the self-calibrating PDSI per site and month (-4 is extreme drought, +4 extremely wet)."""
    readings = get_latest_readings(
        convert_to_standard_units(read_hourly(spark, data_dir)),
        "temperature_2m",
        "precipitation",
    )
    return compute_palmer_index(summarise_days(readings), read_sites(spark, data_dir))


def _summarise_months(days: DataFrame, sites: DataFrame) -> DataFrame:
    def climatological_mean(total_col: str, count_col: str) -> Column:
        windows = Window.partitionBy("site_id", "month"), Window.partitionBy("site_id")
        return coalesce(
            *[
                ratio_if_positive(
                    F.sum(total_col).over(window), F.sum(count_col).over(window)
                )
                for window in windows
            ]
        )

    has_inputs = col("latitude").isNotNull() & col("max_temperature").isNotNull()
    demand = when(
        has_inputs, hargreaves_demand(extraterrestrial_radiation("latitude", "date"))
    )
    month_hours = HOURS_PER_DAY * col("length")
    coverage = least(col("rain_hours") / month_hours, lit(1.0))
    imputed_rain = zeroifnull("rain") + (
        1 - coverage
    ) * month_hours * climatological_mean("rain", "rain_hours")
    daily_demand = coalesce(
        ratio_if_positive("demand", "demand_days"),
        climatological_mean("demand", "demand_days"),
    )
    return (
        days.join(
            sites.select("site_id", "district_id", "latitude", "water_capacity_mm"),
            "site_id",
            "left",
        )
        .withColumn("demand", demand)
        .groupBy(
            "site_id",
            "district_id",
            "water_capacity_mm",
            year("date").alias("year"),
            month("date").alias("month"),
        )
        .agg(
            F.max(month_index("date")).alias("position"),
            F.max(days_in_month("date")).alias("length"),
            count("*").alias("days"),
            floor_at_zero(F.sum("precipitation")).alias("rain"),
            F.sum("precipitation_hours").alias("rain_hours"),
            F.sum("demand").alias("demand"),
            count("demand").alias("demand_days"),
        )
        .repartition("site_id")
        .withColumns(
            {
                "coverage": coverage,
                "precipitation_mm": imputed_rain,
                "demand_mm": col("length") * daily_demand,
            }
        )
    )


def _with_z_index(flows: DataFrame, pool_districts: bool) -> DataFrame:
    """Compute each month's departure from CAFEC precipitation and its uncalibrated Z index."""
    district = when(lit(pool_districts), col("district_id"))
    pooled = flows.withColumn(
        "pool", struct(district, when(district.isNull(), col("site_id")))
    )
    group_keys = ["pool", "month"]
    normals = pooled.groupBy(group_keys).agg(
        *[
            zeroifnull(ratio_if_positive(F.sum(flow), F.sum(potential))).alias(
                f"usual_{flow}"
            )
            for flow, potential, _ in _WATER_BALANCE_TERMS
        ],
        expr(
            "sum(demand_mm + recharge + runoff) / greatest(sum(precipitation_mm + loss), count(*)) AS aridity"
        ),
        size(collect_set("year")).alias("calibration_years"),
    )
    cafec_precipitation = sum(
        sign * col(f"usual_{flow}") * col(potential)
        for flow, potential, sign in _WATER_BALANCE_TERMS
    )
    departure = F.round(col("precipitation_mm") - cafec_precipitation, 9)
    departures = materialise(
        join_salted(pooled, normals, group_keys, "site_id").withColumn(
            "departure_mm", departure
        )
    )
    mean_abs_departure = (
        greatest(avg(F.abs("departure_mm")), lit(MIN_MEAN_DEPARTURE_MM)) / MM_PER_INCH
    )
    # Clamp the weight: Palmer's formula turns negative for departures far outside the range he fitted it to.
    weight = greatest(
        1.5 * log10((F.max("aridity") + 2.8) / mean_abs_departure) + 0.5, lit(0.1)
    )
    weights = departures.groupBy(group_keys).agg(weight.alias("weight"))
    z_index = col("weight") * col("departure_mm") / MM_PER_INCH
    return join_salted(departures, weights, group_keys, "site_id").select(
        "site_id",
        "position",
        "calibration_years",
        "departure_mm",
        z_index.alias("first_z_index"),
    )


def _fit_duration_factors(anomalies: DataFrame) -> DataFrame:
    """Fit wet and dry duration factors per site by regressing the most extreme cumulative Z on spell length."""

    def rolling_z_sum(length: int) -> Column:
        window = (
            Window.partitionBy("site_id")
            .orderBy("position")
            .rangeBetween(1 - length, 0)
        )
        total = when(
            count("*").over(window) == length, F.sum("first_z_index").over(window)
        )
        return struct(lit(length).alias("length"), total.alias("total"))

    extremes = (
        anomalies.select(
            "site_id", array(*map(rolling_z_sum, SPELL_MONTHS)).alias("spells")
        )
        .select("site_id", inline("spells"))
        .groupBy("site_id", "length")
        .agg(
            (F.max("total") / EXTREME).alias("wet"),
            (-F.min("total") / EXTREME).alias("dry"),
        )
    )
    site_window = Window.partitionBy("site_id")
    factors = []
    for side in ("wet", "dry"):
        # Z sums to about zero over a full record, so fit only lengths up to that of the most extreme spell.
        peak_length = F.max(struct(side, "length")).over(site_window)["length"]
        extremes = extremes.withColumn(
            side, when(col("length") <= peak_length, col(side))
        )
        extremes = extremes.withColumn(
            f"{side}_fit", regr_slope(side, "length").over(site_window)
        )
        # Shift the intercept so the line passes through the point with the largest residual.
        slope = F.max(f"{side}_fit")
        intercept = F.max(col(side) - col(f"{side}_fit") * col("length"))
        is_valid_fit = (
            (F.round(slope, 9) > 0) & (F.round(intercept, 9) > 0)
        ).eqNullSafe(True)
        factors.append(is_valid_fit.alias(f"{side}_fitted"))
        factors.append(
            when(is_valid_fit, slope).otherwise(PALMER_SLOPE).alias(f"{side}_slope")
        )
        factors.append(
            when(is_valid_fit, intercept)
            .otherwise(PALMER_INTERCEPT)
            .alias(f"{side}_intercept")
        )
    return extremes.groupBy("site_id").agg(*factors)


def _compute_water_balance(
    series: SeriesBatch, rain: np.ndarray, demand: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    top_capacity = np.minimum(TOPSOIL_MM, capacity)
    initial_state = [
        top_capacity,
        capacity - top_capacity,
        *[0.0] * (len(_FLOW_COLUMNS) - 2),
    ]
    return series.scan(
        _water_balance_step, initial_state, rain, demand, capacity, top_capacity
    )


def _water_balance_step(last, rain, demand, capacity, top_capacity) -> tuple:
    """Advance the water balance by one month and return the values of ``_FLOW_COLUMNS``.

    The topsoil recharges and depletes first; subsoil loss is proportional to its remaining moisture.
    """
    topsoil, subsoil = last[:2]
    stored = topsoil + subsoil

    def compute_layer_losses(deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        topsoil_loss = np.minimum(topsoil, deficit)
        return topsoil_loss, np.minimum(
            subsoil, (deficit - topsoil_loss) * subsoil / capacity
        )

    surplus = np.maximum(rain - demand, 0.0)
    topsoil_loss, subsoil_loss = compute_layer_losses(np.maximum(demand - rain, 0.0))
    recharge = np.minimum(surplus, capacity - stored)
    topsoil_recharge = np.minimum(surplus, top_capacity - topsoil)
    loss = topsoil_loss + subsoil_loss
    layers = (
        topsoil + topsoil_recharge - topsoil_loss,
        subsoil + recharge - topsoil_recharge - subsoil_loss,
    )
    flows = np.minimum(demand, rain + loss), recharge, surplus - recharge, loss
    return *layers, *flows, capacity - stored, stored, sum(compute_layer_losses(demand))


def _calibrate(
    series: SeriesBatch, position: np.ndarray, z_index: np.ndarray, *factors: np.ndarray
) -> np.ndarray:
    """Iteratively rescale negative and positive Z to bring the PDSI's 2nd and 98th percentiles to -4 and +4.

    Rescaling can shift the end of a spell by months, so the percentiles are discontinuous and may overshoot.
    The step size therefore decays, and each site keeps its lowest-error iteration. A side (wet or dry) with
    no spells is not rescaled.
    """
    follows = np.diff(position, prepend=position[:1]) == 1
    best_result = np.zeros((3, len(z_index)))
    min_error = np.inf
    for iteration in range(CALIBRATION_PASSES):
        pdsi = _compute_severity(series, follows, z_index, *factors)
        tail_magnitudes = np.array(
            [
                -series.quantile(pdsi, EXTREME_SHARE),
                series.quantile(pdsi, 1 - EXTREME_SHARE),
            ]
        )
        errors = np.abs(tail_magnitudes - EXTREME)
        best_result = np.where(
            np.hypot(*errors) < min_error,
            [z_index, pdsi, errors.max(axis=0)],
            best_result,
        )
        min_error = np.minimum(min_error, np.hypot(*errors))
        scale_factors = EXTREME / np.where(
            tail_magnitudes >= SPELL_THRESHOLD, tail_magnitudes, EXTREME
        )
        z_index = z_index * np.where(z_index < 0, *scale_factors) ** (
            1 / (1 + iteration / 4)
        )
    return best_result


def _compute_severity(
    series: SeriesBatch, follows: np.ndarray, z_index: np.ndarray, *factors: np.ndarray
) -> np.ndarray:
    """Compute the PDSI with a forward pass to track spells and a backward pass to classify unresolved months."""
    wet, dry, _, _, provisional, verdict = series.scan(
        _spell_step, [0.0] * 6, follows, z_index, *factors
    )
    return series.scan(
        _backtrack_step,
        [0.0] * 2,
        follows,
        wet,
        dry,
        provisional,
        verdict,
        backwards=True,
    )[0]


def _spell_step(
    last, follows, z, wet_slope, wet_intercept, dry_slope, dry_intercept
) -> tuple:
    """Advance the spell state by one month.

    The state holds the incipient wet, incipient dry and established spell indices (Palmer's X1, X2 and X3),
    the abatement, the provisional PDSI and ``verdict``. Abatement is the cumulative Z opposing the established
    spell since it last intensified. ``verdict`` classifies earlier unresolved months: 1 wet, -1 dry, 0 part of
    the established spell. It is NaN while the current month is also unresolved.
    """
    wet, dry, spell, abatement = np.where(follows, last[:4], 0.0)
    sign, zero = np.sign(spell), np.zeros(len(z))
    slope, intercept = np.where(
        spell > 0, [wet_slope, wet_intercept], [dry_slope, dry_intercept]
    )
    wet = np.maximum((wet_intercept * wet + z) / (wet_slope + wet_intercept), 0.0)
    dry = np.minimum((dry_intercept * dry + z) / (dry_slope + dry_intercept), 0.0)
    spell = (intercept * spell + z) / (slope + intercept)
    abatement = abatement + SPELL_THRESHOLD * slope - sign * z
    transitions = {
        "deepens": (
            (sign != 0) & (abatement <= 0),
            (zero, zero, spell, zero, spell, zero),
        ),
        "abates": (
            sign * spell > SPELL_THRESHOLD,
            (wet, dry, spell, abatement, spell, zero + np.nan),
        ),
        "turns wet": (wet >= SPELL_THRESHOLD, (zero, dry, wet, zero, wet, zero + 1)),
        "turns dry": (dry <= -SPELL_THRESHOLD, (wet, zero, dry, zero, dry, zero - 1)),
        "wavers": (
            (wet > 0) & (dry < 0),
            (wet, dry, zero, zero, np.where(wet >= -dry, wet, dry), zero + np.nan),
        ),
    }
    conditions, states = zip(*transitions.values())
    return np.select(
        conditions,
        list(map(np.array, states)),
        np.array([wet, dry, zero, zero, wet + dry, np.where(wet > 0, 1, -1)]),
    )


def _backtrack_step(later, follows, wet, dry, provisional, verdict) -> tuple:
    """Backtrack one month, assigning an unresolved month the wet or dry index based on the spell that follows."""
    should_backfill = np.isnan(verdict) & (later[1] != 0)
    use_wet = ((wet > 0) & (later[1] > 0)) | (dry == 0)
    side = np.where(
        should_backfill, np.where(use_wet, 1.0, -1.0), np.nan_to_num(verdict)
    )
    return (
        np.where(should_backfill, np.where(use_wet, wet, dry), provisional),
        side * follows,
    )
