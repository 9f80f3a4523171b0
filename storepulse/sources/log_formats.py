"""Definitions and parsers for the six text log formats. Lines are parsed into typed events or rejected with a reason."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.parsing import (
    SIMPLE_DATETIME_PATTERN,
    SIMPLE_EPOCH_PATTERN,
    SIMPLE_INTEGER_PATTERN,
    parse_datetime,
    parse_epoch_seconds,
    null_if_empty,
    parse_long,
)

REJECT_COLUMNS = ("seq", "log_name", "file_name", "line", "reason")

_ID_FIELDS = frozenset({"user_id", "item_id", "category_id", "ad_id", "order_id"})
_TIME_FIELDS = frozenset({"epoch_s", "clock_time"})
_FAST_PATH_PATTERNS = dict.fromkeys(_ID_FIELDS, SIMPLE_INTEGER_PATTERN) | {
    "epoch_s": SIMPLE_EPOCH_PATTERN,
    "clock_time": SIMPLE_DATETIME_PATTERN,
}


class MalformedLineError(ValueError):
    """Raised in strict mode for a line that cannot be parsed."""


@dataclass(frozen=True)
class LogFormat:
    """A delimited log format, defined by its separator and ordered fields; ``None`` marks an unused field.

    Lines are split at every separator, with no unquoting or trimming. Extra fields are ignored and empty strings
    become null. The time field becomes the column ``ts``; ``zone`` is the time zone of ``clock_time`` fields.
    """

    name: str
    separator: str
    fields: tuple[str | None, ...]
    zone: str = "UTC"

    @property
    def columns(self) -> list[str]:
        """Names of the typed columns."""
        return [
            "ts" if field in _TIME_FIELDS else field for field in self.fields if field
        ]

    def split(self) -> Column:
        """Split ``line`` into an array of raw fields."""
        return F.split("line", self.separator, len(self.fields) + 1)

    def values(self, parts: Column) -> dict[str, Column]:
        """Convert a split line to typed columns; missing or unparseable fields become null."""
        typed_columns = (
            self._convert(field, F.get(parts, index))
            for index, field in enumerate(self.fields)
            if field
        )
        return dict(zip(self.columns, typed_columns, strict=True))

    def fault(self, parts: Column, values: dict[str, Column]) -> Column:
        """Return the first validation error for ``line``, or null if it is valid."""
        reason = F.when(null_if_empty("line").isNull(), "empty").when(
            F.size(parts) < len(self.fields), "too_few_fields"
        )
        for name in self.columns:
            if name in _ID_FIELDS:
                reason = reason.when(values[name].isNull(), "bad_id")
        return reason.when(values["ts"].isNull(), "bad_time")

    def is_unusual(self) -> Column:
        """Check whether ``line`` may be malformed. One regex validates most lines far more cheaply than parsing."""
        field_patterns = (
            _FAST_PATH_PATTERNS.get(field, f"[^{self.separator}]*+")
            for field in self.fields
        )
        line_pattern = rf"\A{self.separator.join(field_patterns)}({self.separator}|\z)"
        return F.col("line").isNull() | ~F.col("line").rlike(line_pattern)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and ``reason`` to a batch or streaming DataFrame with a ``line`` column."""
        parts = F.col("parts")
        typed_df = lines.withColumn("parts", self.split()).withColumns(
            self.values(parts)
        )
        reason = self.fault(parts, {name: F.col(name) for name in self.columns})
        return typed_df.select(
            *lines.columns,
            _with_pushdown_barrier(*self.columns, reason.alias("reason")),
        )

    def events(self, parsed: DataFrame) -> DataFrame:
        """Return the valid lines from :meth:`parse` as typed events with their ``seq``."""
        return filter_valid_lines(parsed).select("seq", *self.columns)

    def _convert(self, field: str, raw_value: Column) -> Column:
        if field == "epoch_s":
            return parse_epoch_seconds(raw_value)
        if field == "clock_time":
            return parse_datetime(raw_value, self.zone)
        return (
            parse_long(raw_value) if field in _ID_FIELDS else null_if_empty(raw_value)
        )


BEHAVIOR = LogFormat(
    "behavior", ",", ("user_id", "item_id", "category_id", "behavior", "epoch_s")
)
ACCESS = LogFormat(
    "access", " ", ("ip", "user_name", None, "clock_time", None, "http_method", "url")
)
AD_CLICK = LogFormat(
    "ad_click", ",", ("user_id", "ad_id", "province", "city", "epoch_s")
)
LOGIN = LogFormat("login", ",", ("user_id", "ip", "login_state", "epoch_s"))
ORDER = LogFormat("order", ",", ("order_id", "event_type", "tx_id", "epoch_s"))
RECEIPT = LogFormat("receipt", ",", ("tx_id", "pay_channel", "epoch_s"))

LOG_FORMATS = {
    log.name: log for log in (BEHAVIOR, ACCESS, AD_CLICK, LOGIN, ORDER, RECEIPT)
}


def parse_suspect_lines(
    lines: DataFrame, log_formats: Collection[LogFormat]
) -> DataFrame:
    """Return the potentially malformed lines of the given logs with their ``reason``, in a single pass."""

    def dispatch_by_log(build_expr: Callable[[LogFormat], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("log_name") == log.name, build_expr(log))
                for log in log_formats
            )
        )

    parts = F.col("parts")
    reason = dispatch_by_log(lambda log: log.fault(parts, log.values(parts)))
    return (
        lines.where(dispatch_by_log(LogFormat.is_unusual))
        .withColumn("parts", dispatch_by_log(LogFormat.split))
        .select(*lines.columns, _with_pushdown_barrier(reason.alias("reason")))
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.where(F.col("reason").isNull())


def get_rejected_lines(
    parsed: DataFrame, strict: bool = False, columns: Sequence[str] = REJECT_COLUMNS
) -> DataFrame:
    """Return the malformed lines to quarantine. In strict mode, raise :class:`MalformedLineError` if there are any."""
    rejects = parsed.where(F.col("reason").isNotNull()).select(*columns)
    if strict and (first_reject := rejects.first()):
        raise MalformedLineError(
            f"malformed line ({first_reject.reason}): {first_reject.asDict()}"
        )
    return rejects


def _with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a generator to block predicate pushdown, which would copy the parser into every later filter."""
    return F.inline(F.array(F.struct(*columns)))
