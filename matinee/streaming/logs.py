"""Parse the web tier's raw log into typed rating events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee import schemas
from matinee.operators.parsing import extract_payloads, parse_payloads
from matinee.sources import topics
from matinee.sources.feeds import is_unnumbered, read_feed
from matinee.sources.warehouse import Release, Warehouse
from matinee.streaming.relay import Relay
from matinee.streaming.runner import in_turn, start_steps, writer

PAYLOADS_FEED = "rating_payloads"
NUMBERED_PAYLOADS = Relay("log_numbering", "numbered_payloads", PAYLOADS_FEED)


def start_log_filter(
    warehouse: Warehouse, log: DataFrame, *, live: bool = False, to: str | None = None
) -> list[StreamingQuery]:
    """Forward the payload of every rating log line to a sink for downstream jobs.

    The sink is the folder or Kafka topic ``to``, by default the warehouse's ``rating_payloads`` folder.
    Delivery is exactly-once for a folder and at-least-once for a topic, where a restart may resend a batch.
    Text file input first goes through a line numbering stage.
    """

    def append_payloads(release: Release, lines: DataFrame) -> None:
        NUMBERED_PAYLOADS.append(release, extract_payloads(lines))

    stages = []
    to = to or warehouse.folder / PAYLOADS_FEED
    payloads = (
        NUMBERED_PAYLOADS.stream(warehouse)
        if is_unnumbered(log)
        else extract_payloads(log)
    )
    if is_unnumbered(log):
        stages = in_turn(
            [
                start_steps(
                    warehouse,
                    NUMBERED_PAYLOADS.job,
                    log,
                    append_payloads,
                    live,
                    None,
                    NUMBERED_PAYLOADS.pass_on,
                )
            ],
            live,
        )
    if topics.is_topic(to):
        stream_writer = writer(
            warehouse, "log_filter", topics.payload_records(payloads), live
        )
        return [
            *stages,
            stream_writer.format("kafka")
            .options(**topics.topic_options(to, "topic"))
            .start(),
        ]
    return [
        *stages,
        writer(warehouse, "log_filter", payloads, live).format("parquet").start(to),
    ]


def read_payload_stream(warehouse: Warehouse) -> DataFrame:
    """Read the log filter's default sink as a stream. Only committed batches are visible."""
    return read_feed(warehouse.spark, warehouse.folder / PAYLOADS_FEED, PAYLOADS_FEED)


def read_forwarded_payloads(warehouse: Warehouse) -> DataFrame:
    """Read all payloads written to the log filter's default sink so far."""
    return warehouse.spark.read.schema(schemas.INPUT_SCHEMAS[PAYLOADS_FEED]).parquet(
        warehouse.folder / PAYLOADS_FEED
    )


def start_event_parser(
    warehouse: Warehouse, log: DataFrame, *, live: bool = False
) -> StreamingQuery:
    """Append the log's rating events to ``log_events``, and malformed ones to ``malformed_payloads``."""

    def process_batch(release: Release, lines: DataFrame) -> None:
        release.append(
            "log_events",
            parse_or_quarantine(release, extract_payloads(lines), "malformed_payloads"),
        )

    return start_steps(warehouse, "event_parser", log, process_batch, live)


def parse_or_quarantine(
    release: Release, payloads: DataFrame, quarantine_table: str
) -> DataFrame:
    """Return valid payloads with their parsed fields, and append malformed ones to ``quarantine_table``."""
    parsed = parse_payloads(payloads)
    release.append(
        quarantine_table,
        parsed.filter(F.isnotnull("reason")).select("log_id", "payload", "reason"),
    )
    return parsed.filter(F.isnull("reason")).drop("reason")
