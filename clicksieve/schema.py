"""Column names, file layouts and feature lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

UPLOAD_ID = "upload_id"
LINE_NO = "line_no"
SOURCE_FILE = "source_file"
LABEL = "is_attributed"
SCORE = "score"
PREDICTION = "prediction"
COPIES = "copies"

CATEGORICAL_FIELDS = ("app", "device", "os", "channel")
CALENDAR_FIELDS = ("hour", "dow", "doy")
TIME_FIELDS = ("day", "hour", "minute", "second")

# The count features of the production model, each with the columns that the counted clicks share.
COUNT_KEYS = {
    "ip_clicks": ("ip",),
    "app_clicks": ("app",),
    "os_clicks": ("os",),
    "device_clicks": ("device",),
    "app_device_comb_clicks": ("app", "device"),
    "ip_app_comb_clicks": ("ip", "app"),
    "app_os_comb_clicks": ("app", "os"),
}

# The count features of the alternative set, which looks only at what each address does.
IP_COUNT_KEYS = {
    "ip_clickcount": ("ip",),
    "ip_tcount": ("ip", "day", "hour"),
    "ip_app_count": ("ip", "app"),
    "ip_app_os_count": ("ip", "app", "os"),
}

MODEL_FEATURES = (*CATEGORICAL_FIELDS, *CALENDAR_FIELDS, *COUNT_KEYS)
ALTERNATIVE_FEATURES = (*CATEGORICAL_FIELDS, *TIME_FIELDS, *IP_COUNT_KEYS)
SCORING_COLUMNS = ("click_id", "ip", *MODEL_FEATURES, "click_time")
PREDICTION_COLUMNS = (*SCORING_COLUMNS, PREDICTION)

QUARANTINE_SCHEMA = "upload_id bigint, line_no bigint, layout string, reason string, line string, source_file string"

# Only downloads have this time, so its absence never makes a click incomplete.
OPTIONAL_FIELD = "attributed_time"


def get_field_type(name: str) -> DataType:
    """Type of a click field. Times are wall-clock values, so no session time zone can shift them."""
    if name.endswith("_time"):
        return TimestampNTZType()
    return {LABEL: IntegerType(), PREDICTION: DoubleType()}.get(name, LongType())


def build_schema(*names: str) -> StructType:
    """The schema of click fields, features and predictions, in the given order."""
    return StructType([StructField(name, get_field_type(name)) for name in names])


@dataclass(frozen=True)
class Layout:
    """The fields of a click file, by position."""

    name: str
    fields: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return build_schema(*self.fields)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name != OPTIONAL_FIELD)


TRAIN_LAYOUT = Layout(
    "train", ("ip", *CATEGORICAL_FIELDS, "click_time", OPTIONAL_FIELD, LABEL)
)
SCORE_LAYOUT = Layout("score", ("click_id", "ip", *CATEGORICAL_FIELDS, "click_time"))
LAYOUTS = (TRAIN_LAYOUT, SCORE_LAYOUT)
