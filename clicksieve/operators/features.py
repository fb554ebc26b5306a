"""The production and alternative feature sets, which add time fields and click counts to each click."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicksieve.functions.calendar import time_fields
from clicksieve.operators.counts import CountFeatures
from clicksieve.schema import IP_COUNT_KEYS, CALENDAR_FIELDS, TIME_FIELDS


@dataclass(frozen=True)
class FeatureSet:
    """Features aggregated over one batch of clicks, which can be joined to any subset of that batch."""

    time_fields: tuple[str, ...]
    counts: CountFeatures

    def attach(self, clicks: DataFrame) -> DataFrame:
        # Add time fields that are not join keys after the joins, to keep shuffled rows narrow.
        key_fields = [
            name
            for name in self.time_fields
            if any(name in lookup.keys for lookup in self.counts.lookups)
        ]
        joined_df = self.counts.attach(clicks.withColumns(time_fields(key_fields)))
        return joined_df.withColumns(
            time_fields(name for name in self.time_fields if name not in key_fields)
        )


def build_model_features(
    batch: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None
) -> FeatureSet:
    """Build the 14 features of the production model.

    Counts are computed within the batch, per ``by`` group, unless a count table is provided.
    """
    if counts is None:
        return FeatureSet(CALENDAR_FIELDS, CountFeatures.within(batch, by=by))
    return FeatureSet(CALENDAR_FIELDS, CountFeatures.from_table(batch, counts, by))


def build_alternative_features(batch: DataFrame, by: Sequence[str] = ()) -> FeatureSet:
    """Build fine-grained time fields and four per-IP counts. Clicks with a null channel are not counted."""
    time_features_df = batch.withColumns(time_fields(TIME_FIELDS))
    return FeatureSet(
        TIME_FIELDS,
        CountFeatures.within(time_features_df, IP_COUNT_KEYS, by, counted="channel"),
    )


def with_model_features(
    batch: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None
) -> DataFrame:
    """Add the features from ``build_model_features`` to the batch."""
    return build_model_features(batch, by, counts).attach(batch)


def with_alternative_features(batch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the features from ``build_alternative_features`` to the batch."""
    return build_alternative_features(batch, by).attach(batch)
