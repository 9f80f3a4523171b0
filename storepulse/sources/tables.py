"""Source table definitions. In all event tables, ``seq`` is the arrival order and ``ts`` is the event time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources.storage import stream_files


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, stored as ``<name>.parquet`` (file or directory) in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet data from ``path`` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream_path(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a directory or a single file as a stream using this table's schema."""
        return stream_files(spark, path, "parquet", self.schema, files_per_batch)


SHOP_EVENTS = Table(
    "shop_events",
    "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp",
)
WEB_REQUESTS = Table(
    "web_requests",
    "seq bigint, ip string, user_name string, http_method string, url string, ts timestamp",
)
PROMO_EVENTS = Table(
    "promo_events",
    "seq bigint, user_id bigint, behavior string, channel string, ts timestamp",
)
AD_CLICK_EVENTS = Table(
    "ad_click_events",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp",
)
LOGIN_ATTEMPTS = Table(
    "login_attempts",
    "seq bigint, user_id bigint, ip string, login_state string, ts timestamp",
)
ORDER_EVENTS = Table(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
)
PAY_RECEIPTS = Table(
    "pay_receipts", "seq bigint, tx_id string, pay_channel string, ts timestamp"
)
LOG_LINES = Table(
    "log_lines", "seq bigint, log_name string, file_name string, line string"
)
BEHAVIOR_TOPIC = Table(
    "behavior_topic",
    "msg_offset bigint, msg_partition int, msg_key binary, msg_value binary, broker_ts timestamp",
)
FRAUD_REVIEWS = Table("fraud_reviews", "user_id bigint, is_fraud boolean, fold string")

EVENT_TABLES = (
    SHOP_EVENTS,
    WEB_REQUESTS,
    PROMO_EVENTS,
    AD_CLICK_EVENTS,
    LOGIN_ATTEMPTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
)
