"""Business thresholds and the categories and labels derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

ALERT, CAUTION, OK = "ALERT", "Caution", "OK"
ACCEPTED = "accepted"
WARNING = "warning"
REJECTED = "rejected"

# Inclusive upper bounds on the stock-out day for each risk status and chart colour band.
ALERT_DAYS, CAUTION_DAYS = 5, 10
RED_DAYS, ORANGE_DAYS = 7, 11

# Reduction in mean absolute error (units per day) above which weather is a clear improvement.
MAE_GAIN_THRESHOLD = 0.5

# Exclusive lower bounds for light and heavy precipitation, in millimetres per day.
LIGHT_PRECIPITATION = 1.5
HEAVY_PRECIPITATION = 8.0

REORDER_ADVICE = {
    ALERT: "Reorder at once.",
    CAUTION: "Reorder within the coming days.",
}


def risk_status(days_left: Column) -> Column:
    """Classify stock-out risk as ALERT, Caution or OK. Null (no stock-out) is OK."""
    return (
        when(days_left <= ALERT_DAYS, ALERT)
        .when(days_left <= CAUTION_DAYS, CAUTION)
        .otherwise(OK)
    )


def reorder_advice(status: Column) -> Column:
    """Return the reorder advice for a risk status, or null if no action is needed."""
    alert_advice = when(status == ALERT, REORDER_ADVICE[ALERT])
    return alert_advice.when(status == CAUTION, REORDER_ADVICE[CAUTION])


def colour_band(days_left: Column) -> Column:
    """Return the colour of an item's bar in the risk chart."""
    return (
        when(days_left <= RED_DAYS, "red")
        .when(days_left <= ORANGE_DAYS, "orange")
        .otherwise("green")
    )


def format_days_label(days_left: Column, horizon: Column) -> Column:
    """Format the stock-out day as text, or as e.g. `>14` if stock lasts beyond the horizon."""
    return coalesce(days_left.cast("string"), concat(lit(">"), horizon.cast("string")))


def parse_days_label(label: Column) -> Column:
    """Invert `format_days_label`. Returns null for `>14`, which is not the same as day 14."""
    return label.try_cast("int")


def weather_benefit(delta_mae: Column) -> Column:
    """Classify whether weather reduces an item's forecast error: Yes, Marginal or No."""
    return (
        when(delta_mae > MAE_GAIN_THRESHOLD, "Yes")
        .when(delta_mae > 0, "Marginal")
        .otherwise("No")
    )


def precipitation_class(millimetres: Column) -> Column:
    """Classify daily precipitation; return null if the amount is unknown."""
    return (
        when(millimetres > HEAVY_PRECIPITATION, "Heavy Rain/Snow")
        .when(millimetres > LIGHT_PRECIPITATION, "Light Rain/Snow")
        .when(millimetres.isNotNull(), "Dry")
    )
