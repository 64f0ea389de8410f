"""Column expressions: parsing, clock arithmetic, labels and exact math."""

from pedalwise.functions.labels import (
    DAYPART_LABELS,
    RIDER_TYPES,
    daypart,
    precip_bucket,
    temp_bucket,
    trip_temp_bucket,
    weather_state,
)
from pedalwise.functions.numeric import (
    exact_mean,
    exact_sum,
    haversine_km,
    pct,
    round_ratio_1dp,
)
from pedalwise.functions.parsing import (
    clean_label,
    clean_name,
    parse_date,
    parse_decimal,
    parse_local_time,
)
from pedalwise.functions.timeparts import (
    day_name,
    epoch_seconds,
    hour_boundaries_between,
    hour_start,
    is_weekend,
    iso_day_of_week,
    month_start,
    seconds_between,
    week_start,
)

__all__ = [
    "DAYPART_LABELS", "RIDER_TYPES", "clean_label", "clean_name", "day_name", "daypart",
    "epoch_seconds", "exact_mean", "exact_sum", "haversine_km", "hour_boundaries_between",
    "hour_start", "is_weekend", "iso_day_of_week", "month_start", "parse_date",
    "parse_decimal", "parse_local_time", "pct", "precip_bucket", "round_ratio_1dp",
    "seconds_between", "temp_bucket", "trip_temp_bucket", "weather_state", "week_start",
]
