"""Keeping one row per key: the effective prediction and the latest feature.

Both are aggregations (``max_by`` over a struct ordering), not windows, so
Spark combines partially on the map side and never sorts a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTION_KEY = ("run", "tag", "scan_id")


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)


def _numeric_order(df: DataFrame, order: Sequence[str]) -> Column | None:
    """One decimal that orders rows like ``(time, id)``: microseconds since
    the epoch times 10^19 plus the id. Returns None for other orderings."""
    if len(order) != 2:
        return None
    t, i = (df.schema[c].dataType for c in order)
    if not isinstance(t, (T.TimestampNTZType, T.TimestampType)) or not isinstance(i, (T.LongType, T.IntegerType)):
        return None
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'" if isinstance(t, T.TimestampNTZType) else "TIMESTAMP'1970-01-01 00:00:00 UTC'"
    micros = F.expr(f"timestampdiff(MICROSECOND, {epoch}, `{order[0]}`)").cast("decimal(38,0)")
    return micros * F.lit(Decimal(10 ** 19)).cast("decimal(38,0)") + F.col(order[1]).cast("decimal(38,0)")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    When every kept column is fixed-width and the order is (time, id), each
    column is picked by ``max_by`` over a single decimal ordering key, whose
    buffers are mutable, so Spark runs a hash aggregate (partial, then final)
    with no sort. Otherwise a struct is picked, which Spark aggregates by
    sorting. Ties of the whole order tuple pick an arbitrary one of the tied
    rows (they are copies when the id is unique).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = _numeric_order(df, order)
    if ordering is not None and all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in rest):
        keyed = df.withColumn("__o", ordering)
        return keyed.groupBy(*keys).agg(*[F.max_by(c, "__o").alias(c) for c in rest]).select(*keys, *rest)
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("__w")).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in rest])


def effective_predictions(predictions: DataFrame) -> DataFrame:
    """Per (run, tag, scan_id) the latest delivered row, ties to the larger pred_id."""
    return latest_by(predictions, PREDICTION_KEY, ("written_at", "pred_id"))


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Effective predictions whose ``y_pred`` is 0 or 1."""
    eff = effective_predictions(predictions.select("run", "tag", "scan_id", "pred_id", "y_pred", "written_at"))
    return eff.where(F.col("y_pred").isin(0, 1))


def latest_features(features: DataFrame, dim: int = 32) -> DataFrame:
    """Per scan_id the latest extraction (ties: larger feature_id), keeping
    only complete vectors of ``dim`` values."""
    eff = latest_by(features.select("scan_id", "feature_id", "extracted_at", "embedding"),
                    ["scan_id"], ("extracted_at", "feature_id"))
    return eff.where(F.col("embedding").isNotNull() & (F.size("embedding") == dim))
