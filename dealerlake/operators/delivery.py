"""Deliver stored payload batches to the partner API and log every attempt.

Batches are spread over ``lanes`` tasks per feed; each lane gets an equal
share of the per-endpoint rate limit, so the limit holds however many tasks
run at once.  The HTTP client is supplied by the caller as a ``transport``
callable ``(feed, payload) -> status code`` (plus an optional ``login()``),
which keeps credentials and network access out of this module.

Response policy: 200 is sent; 400 splits the batch in halves until the
rejected record stands alone, which is logged with its payload and alerted
while all others are delivered;
401 logs in again and retries; 429 backs off 1, 2, 4, 8 ... up to 60 s;
500 retries three times with back-off, then alerts.  Retries of 401 and 429
are capped.  Delivery is at least once: batches that the log lists as done are
skipped, and a task that Spark runs again may send its batches again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampType

SEND_LOG_SCHEMA = StructType([
    StructField("feed", StringType()),
    StructField("batch_id", StringType()),
    StructField("attempt", IntegerType()),
    StructField("status_code", IntegerType()),
    StructField("outcome", StringType()),
    StructField("alert", BooleanType()),
    StructField("sent_at", TimestampType()),
    StructField("rejected_record", StringType()),
])
# Outcomes after which a batch needs no further delivery.
DONE = ("sent", "split", "rejected")


@dataclass(frozen=True)
class DeliveryPolicy:
    requests_per_minute: int = 100
    lanes: int = 4
    server_error_retries: int = 3
    auth_retries: int = 2
    throttle_retries: int = 8
    max_backoff_seconds: float = 60.0


class Pacer:
    """Spaces the requests of one lane: first tries, halves of split batches and retries alike."""

    def __init__(self, interval: float, sleep: Callable[[float], None], clock: Callable[[], float]):
        self.interval, self.sleep, self.clock, self.last = interval, sleep, clock, None

    def wait(self) -> None:
        """Return once the lane may send again."""
        if self.last is not None:
            left = self.interval - (self.clock() - self.last)
            if left > 0:
                self.sleep(left)
        self.last = self.clock()


def backoff_seconds(retry: int, policy: DeliveryPolicy) -> float:
    """1, 2, 4, 8 ... seconds, capped."""
    return min(float(2 ** retry), policy.max_backoff_seconds)


def send_one(feed: str, batch_id: str, payload: str, transport: Callable, policy: DeliveryPolicy,
             sleep: Callable[[float], None], clock: Callable[[], float], pacer: Pacer | None = None,
             done: frozenset[str] = frozenset()) -> list[tuple]:
    """Send one batch under the policy; one log row per attempt, the batch's own outcome last.

    Parts of a split batch that ``done`` lists were settled by an earlier run and are not sent again.
    """
    rows = []
    pacer = pacer or Pacer(0.0, sleep, clock)
    retries = {"401": 0, "429": 0, "500": 0}

    def log(code: int, outcome: str, alert: bool = False, record: str | None = None) -> None:
        now = pd.Timestamp(round(clock() * 1_000_000), unit="us")
        rows.append((feed, batch_id, len(rows) + 1, code, outcome, alert, now, record))

    while True:
        pacer.wait()
        code = int(transport(feed, payload))
        if code == 200:
            log(code, "sent")
        elif code == 400:
            records = _records(payload)
            if len(records) < 2:
                log(code, "rejected", True, payload)
                return rows
            log(code, "retry")
            parts = []
            for i, half in enumerate((records[: len(records) // 2], records[len(records) // 2:])):
                part = f"{batch_id}.{i}"
                parts.append([] if part in done else send_one(feed, part, json.dumps(half, ensure_ascii=False), transport, policy, sleep, clock, pacer, done))
            failed = any(part and part[-1][4] == "failed" for part in parts)
            log(code, "failed" if failed else "split", failed)
            return [*parts[0], *parts[1], *rows]
        elif code == 401 and retries["401"] < policy.auth_retries:
            retries["401"] += 1
            log(code, "retry")
            login = getattr(transport, "login", None)
            if login is not None:
                login()
            continue
        elif code == 429 and retries["429"] < policy.throttle_retries:
            log(code, "retry")
            sleep(backoff_seconds(retries["429"], policy))
            retries["429"] += 1
            continue
        elif code >= 500 and retries["500"] < policy.server_error_retries:
            log(code, "retry")
            sleep(backoff_seconds(retries["500"], policy))
            retries["500"] += 1
            continue
        else:
            log(code, "failed", True)
        return rows


def _records(payload: str) -> list:
    """Records of a payload; a text that is no JSON array counts as one."""
    try:
        found = json.loads(payload)
    except ValueError:
        return []
    return found if isinstance(found, list) else []


def read_send_log(spark: SparkSession, path: str) -> DataFrame:
    """All attempts logged at ``path``; none before the first delivery."""
    try:
        return spark.read.schema(SEND_LOG_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SEND_LOG_SCHEMA)


def deliver_batches(batches: DataFrame, transport: Callable, log_path: str, policy: DeliveryPolicy = DeliveryPolicy(),
                    sleep: Callable[[float], None] = time.sleep, clock: Callable[[], float] = time.time) -> DataFrame:
    """Send every batch that the log at ``log_path`` does not list as done, append all attempts to it, and return it.

    The sending happens here, in one action; reading the returned log sends
    nothing.  Each lane sends its requests one after another, at most
    ``requests_per_minute / lanes`` per minute, whatever they are for.  Of a batch that was split and then failed, only the
    parts not yet settled are sent again.
    """
    spark = batches.sparkSession
    done = read_send_log(spark, log_path).where(F.col("outcome").isin(*DONE)).select("feed", "batch_id")
    parts = done.where(F.col("batch_id").contains(".")).groupBy("feed", F.substring_index("batch_id", ".", 1).alias("batch_id")).agg(F.collect_set("batch_id").alias("parts"))
    todo = batches.select("feed", "batch_id", "payload").join(done, on=["feed", "batch_id"], how="left_anti").join(parts, ["feed", "batch_id"], "left")
    lanes = max(1, policy.lanes)
    todo = todo.withColumn("_lane", F.pmod(F.xxhash64("batch_id"), F.lit(lanes)))
    todo = todo.repartition("feed", "_lane").sortWithinPartitions("feed", "batch_id")
    interval = 60.0 * lanes / max(1, policy.requests_per_minute)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = Pacer(interval, sleep, clock)
        for part in parts:
            out = []
            for feed, batch_id, payload, settled in zip(part["feed"], part["batch_id"], part["payload"], part["parts"]):
                out.extend(send_one(feed, batch_id, payload, transport, policy, sleep, clock, pacer, frozenset(() if settled is None else settled)))
            yield pd.DataFrame(out, columns=SEND_LOG_SCHEMA.fieldNames())

    todo.drop("_lane").mapInPandas(run, SEND_LOG_SCHEMA).write.mode("append").parquet(log_path)
    return read_send_log(spark, log_path)


def final_outcomes(log: DataFrame) -> DataFrame:
    """One row per batch: its last attempt."""
    last = log.groupBy("feed", "batch_id").agg(F.max(F.struct("sent_at", "attempt", "status_code", "outcome", "alert",
                                                               "rejected_record")).alias("_l"))
    return last.select("feed", "batch_id", "_l.*")
