"""Streaming jobs over quotes, payment feeds, notifications, documents and basket events.

Each ``*_stream`` function turns a streaming DataFrame into the job's streaming
result; each ``run_*`` job reads the raw tables folder as a file stream, runs the
query with a checkpoint in the shared folder, and returns the result table.
Running a job again with the same checkpoint processes only new files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.core import exact_sum, parse_iso_instant, strict_double, strict_long
from quarry.plans import baskets, markets, payments
from quarry.plans.texts import space_tokens
from quarry.session import job_dir
from quarry.sources.tables import (
    BASKET_EVENTS_SCHEMA,
    DOCUMENTS_SCHEMA,
    PAYMENT_LINES_SCHEMA,
    PAYMENT_NOTICES_SCHEMA,
    PAYMENTS_SCHEMA,
    QUOTES_SCHEMA,
    schema_of,
)
from quarry.streaming import core

# Lines of text files as a table holds them.
TEXT_LINES_SCHEMA = schema_of("file_name STRING, line_no BIGINT, value STRING")
# Files per micro-batch when reading arriving quote files.
QUOTE_FILES_PER_BATCH = 10
# Bytes per micro-batch of arriving tables whose results don't depend on the batches, however many files they come in.
BATCH_BYTES = 1 << 30


# ----------------------------------------------------------------- stream transformations


def quote_stream(spark: SparkSession, folder: str, pattern: str | None = "quotes*.parquet",
                 max_files: int = QUOTE_FILES_PER_BATCH) -> DataFrame:
    """Arriving quote files with the declared quote schema, at most ``max_files`` per batch."""
    return core.file_stream(spark, folder, QUOTES_SCHEMA, pattern=pattern, max_files=max_files)


def price_extremes_stream(quotes: DataFrame) -> DataFrame:
    """Running lowest and highest close per ticker."""
    return quotes.groupBy("Name").agg(F.min("Close").alias("min_close"), F.max("Close").alias("max_close"))


def average_close_stream(quotes: DataFrame) -> DataFrame:
    """Running mean close per ticker, kept as an exact fixed-point sum and a count in the state."""
    agg = quotes.groupBy("Name").agg(
        exact_sum("Close").alias("__sum"), F.count("Close").alias("__n")
    )
    return agg.select("Name", (F.col("__sum").cast("double") / F.col("__n")).alias("avg_close"))


def word_count_stream(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Cumulative counts of single-space-separated tokens over the lines of arriving texts."""
    lines = documents.select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))
    return lines.select(F.explode(space_tokens(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def hourly_basket_events_stream(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """Event counts per one-hour event-time window and lower-cased event type.

    With no ``lateness`` every late event still counts in its own window (the
    state keeps every window, which grows with the covered hours times event
    types). Given a lateness such as ``"2 days"``, windows older than that are
    finalised and dropped from the state.
    """
    parsed = events.select(parse_iso_instant("event_timestamp").alias("instant"), F.lower("event").alias("event"))
    parsed = parsed.where(F.col("instant").isNotNull())
    if lateness:
        parsed = parsed.withWatermark("instant", lateness)
    counts = parsed.groupBy(F.window("instant", "1 hour").alias("w"), "event").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(F.col("w.start").alias("window_start"), "event", "events")


def line_amount_by_status_stream(lines: DataFrame) -> DataFrame:
    """Running mean amount per raw status text, over feed lines whose third field is a decimal number."""
    parts = F.split(F.col("value"), ",", -1)
    amount = strict_double(F.get(parts, 2))
    counted = lines.select(F.get(parts, 3).alias("status"), amount.alias("amount"), F.size(parts).alias("n"))
    counted = counted.where((F.col("n") >= 4) & F.col("amount").isNotNull())
    agg = counted.groupBy("status").agg(
        exact_sum("amount").alias("__sum"), F.count("amount").alias("__n")
    )
    return agg.select("status", (F.col("__sum").cast("double") / F.col("__n")).alias("avg_amount"))


def parsed_average_stream(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Running mean score per region from ``country region score`` lines (space separated).

    Lines whose score is not a decimal number do not count; a region with no other lines has the mean NULL.
    """
    parts = F.split(F.col(text_col), " ", -1)
    score = F.get(parts, 2)
    # A tab doesn't part fields, so one beside a number is part of the field, which then is no number.
    parsed = lines.select(F.get(parts, 1).alias("region"), F.when(~score.rlike(r"\s"), strict_double(score)).alias("score"))
    return parsed.groupBy("region").agg(F.avg("score").alias("avg_score"))


BASKET_CHANGE_SCHEMA = "user string, basket array<struct<fruit_id: bigint, quantity: bigint, added: bigint>>"


def open_baskets_stream(events: DataFrame) -> DataFrame:
    """The open basket of every user for whom a batch changed it, as a list of fruits (empty once all are gone).

    The state of a user is their last checkout and the moves since then, one entry per distinct event. A repeat
    therefore counts once however late it comes, a late checkout takes away what came before it, and the state never
    outgrows the moves of one open basket. An event travels as one text: Spark converts every column anew for every
    user, which takes longer than replaying a user's few moves.
    """
    moves = events.select(
        "user", F.lower("event").alias("event"), F.unix_micros(parse_iso_instant("event_timestamp")).alias("at"),
        F.filter(F.coalesce("fruit_id", F.array().cast("array<bigint>")), lambda f: f.isNotNull()).alias("fruits"),
        F.md5(F.to_json(F.struct("event", "event_timestamp", "fruit_id", "fruit_name"))).alias("id"))
    moves = moves.where("at IS NOT NULL AND event IN ('add_to_basket', 'remove_from_basket', 'checkout')")
    texts = moves.select("user", F.to_json(F.struct("id", "event", "at", "fruits")).alias("move"))
    return texts.groupBy("user").applyInPandasWithState(
        _replay_moves, BASKET_CHANGE_SCHEMA, "paid_at bigint, moves string", "update", GroupStateTimeout.NoTimeout)


def _replay_moves(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    paid_at, stored = state.get if state.exists else (None, "{}")
    moves = json.loads(stored)
    before = _basket(moves)
    for batch in batches:
        for move in map(json.loads, batch["move"]):
            at = move["at"]
            if move["event"] == "checkout":
                paid_at = at if paid_at is None else max(paid_at, at)
            elif paid_at is None or at > paid_at:
                moves[move["id"]] = [at, move["event"] == "add_to_basket", move["fruits"]]
    moves = {move: m for move, m in moves.items() if paid_at is None or m[0] > paid_at}
    state.update((paid_at, json.dumps(moves)))
    after = _basket(moves)
    if after != before:
        yield pd.DataFrame({"user": [key[0]], "basket": [after]})


def _basket(moves: dict) -> list[dict]:
    """Fruits with more pieces put in than taken out, in the order of their ids."""
    pieces: dict[int, dict] = {}
    for at, put_in, fruits in moves.values():
        for fruit in fruits:
            entry = pieces.setdefault(fruit, {"fruit_id": fruit, "quantity": 0, "added": None})
            entry["quantity"] += 1 if put_in else -1
            if put_in:
                entry["added"] = max(entry["added"] or at, at)
    return [pieces[fruit] for fruit in sorted(pieces) if pieces[fruit]["quantity"] > 0]


def basket_sessions_stream(events: DataFrame, gap: str = "24 hours") -> DataFrame:
    """Visits: each user's events that lie at most ``gap`` apart, with their first and last instant, events and checkouts.

    The state keeps all visits, so an event can join two of them however late it comes.
    """
    parsed = events.select("user", F.lower("event").alias("event"), parse_iso_instant("event_timestamp").alias("instant"))
    # A session window ends before an event that comes a full gap later, so it gets a microsecond more.
    visit = F.session_window("instant", f"{gap} 1 microsecond")
    return parsed.where("instant IS NOT NULL").groupBy("user", visit).agg(
        F.min("instant").alias("visit_start"), F.max("instant").alias("visit_end"), F.count("*").alias("events"),
        F.count_if(F.col("event") == "checkout").alias("checkouts")).drop("session_window")


def matched_notices_stream(paid: DataFrame, notices: DataFrame, days: int = 30, lateness: str | None = None) -> DataFrame:
    """Payments and notices of one pay id whose dates lie at most ``days`` apart, whichever arrives first.

    Both sides wait in the state for partners. With no ``lateness`` they wait for ever and no pair is ever missed; with
    one, such as ``"60 days"``, rows that can't find a partner in time any more are dropped, which bounds the state.
    """
    left = paid.select("pay_id", F.try_to_timestamp("created", F.lit("yyyy-MM-dd")).alias("paid_at")).where(
        "pay_id IS NOT NULL AND paid_at IS NOT NULL")
    right = notices.select(strict_long("pay_id").alias("notice_id"), parse_iso_instant("created").alias("notice_time"),
                           F.upper("status").alias("notice_status")).where("notice_id IS NOT NULL AND notice_time IS NOT NULL")
    if lateness:
        left, right = left.withWatermark("paid_at", lateness), right.withWatermark("notice_time", lateness)
    near = F.expr(f"notice_time >= paid_at - INTERVAL {days} DAYS AND notice_time < paid_at + INTERVAL {days + 1} DAYS")
    pairs = left.join(right, (F.col("pay_id") == F.col("notice_id")) & near)
    payment_date = F.to_date("paid_at")
    return pairs.select("pay_id", payment_date.alias("payment_date"), "notice_time", "notice_status",
                        F.date_diff(F.to_date("notice_time"), payment_date).alias("days"))


def error_token_stream(lines: DataFrame, needle: str = "ERROR", text_col: str = "value") -> DataFrame:
    """Per micro-batch rows of tokens containing ``needle`` (counted per batch by the sink)."""
    tokens = lines.select(F.explode(F.split(F.col(text_col), r"\s+", -1)).alias("token"))
    return tokens.where(F.contains(F.col("token"), F.lit(needle)))


def dedup_stream(stream: DataFrame, cols: list[str], event_time: str | None = None,
                 forget_after: str | None = None) -> DataFrame:
    """Emits each distinct row (over ``cols``) once.

    By default every row ever seen stays in the state, so a repeat is dropped
    however late it arrives. With an event-time column and ``forget_after``
    (such as ``"30 days"``) the state keeps a row only that long past the
    watermark, which bounds the state; a repeat arriving later is emitted again.
    """
    if event_time and forget_after:
        return stream.withWatermark(event_time, forget_after).dropDuplicatesWithinWatermark(cols)
    return stream.dropDuplicates(cols)


def ingest_lines_stream(lines: DataFrame) -> DataFrame:
    """Raw feed lines parsed strictly into typed payments, keeping the file each came from."""
    return payments.parse_payment_lines(lines, keep=("file_name",))


# ----------------------------------------------------------------- jobs


def _dirs(spark: SparkSession, label: str, root: str | None = None) -> tuple[str, str]:
    """Output and checkpoint folders: below ``root`` when given (so a later run resumes), else fresh ones."""
    root = root or job_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def run_stream_quotes_to_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "quotes_stream", root)
    core.run_append(quote_stream(spark, base_dir), out, cp)
    return spark.read.schema(QUOTES_SCHEMA).parquet(out)


def run_stream_falling_days(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "falling_days", root)
    core.run_append(markets.falling_days(quote_stream(spark, base_dir)), out, cp)
    return spark.read.schema(QUOTES_SCHEMA).parquet(out)


def run_stream_wide_range_days(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "wide_range_days", root)
    core.run_append(markets.wide_range_days(quote_stream(spark, base_dir)), out, cp)
    return spark.read.parquet(out)


def run_stream_close_open_delta(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "close_open_delta", root)
    core.run_append(markets.close_open_delta(quote_stream(spark, base_dir)), out, cp)
    return spark.read.parquet(out)


def run_stream_price_extremes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "price_extremes", root)
    core.run_complete(price_extremes_stream(quote_stream(spark, base_dir)), out, cp)
    return core.latest_complete(spark, out, schema_of("Name STRING, min_close DOUBLE, max_close DOUBLE"))


def run_stream_average_close(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "average_close", root)
    core.run_update(average_close_stream(quote_stream(spark, base_dir)), out, cp)
    return core.latest_per_key(spark, out, ["Name"], schema_of("Name STRING, avg_close DOUBLE"))


def run_stream_parsed_average(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "parsed_average", root)
    lines = core.file_stream(spark, base_dir, TEXT_LINES_SCHEMA, pattern="score_lines*.parquet", max_bytes=BATCH_BYTES)
    core.run_complete(parsed_average_stream(lines), out, cp)
    return core.latest_complete(spark, out, schema_of("region STRING, avg_score DOUBLE"))


def run_stream_word_count(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "word_count_stream", root)
    docs = core.file_stream(spark, base_dir, DOCUMENTS_SCHEMA, pattern="documents*.parquet", max_bytes=BATCH_BYTES)
    core.run_complete(word_count_stream(docs), out, cp)
    # Least frequent first; the order is applied once to the final table, not to every batch's state.
    return core.latest_complete(spark, out, schema_of("word STRING, count BIGINT")).orderBy("count")


def run_stream_hourly_basket_events(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "hourly_baskets", root)
    events = core.file_stream(spark, base_dir, BASKET_EVENTS_SCHEMA, pattern="basket_events*.parquet", max_bytes=BATCH_BYTES)
    core.run_update(hourly_basket_events_stream(events), out, cp)
    return core.latest_per_key(spark, out, ["window_start", "event"],
                               schema_of("window_start TIMESTAMP, event STRING, events BIGINT"))


def run_stream_basket_sessions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "basket_sessions", root)
    events = core.file_stream(spark, base_dir, BASKET_EVENTS_SCHEMA, pattern="basket_events*.parquet", max_bytes=BATCH_BYTES)
    core.run_complete(basket_sessions_stream(events), out, cp)
    return core.latest_complete(spark, out, schema_of(
        "user STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, events BIGINT, checkouts BIGINT"))


def run_stream_open_baskets(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every batch passes on the baskets it changed; the newest basket of each user is the result."""
    out, cp = _dirs(spark, "open_baskets", root)
    changed = open_baskets_stream(
        core.file_stream(spark, base_dir, BASKET_EVENTS_SCHEMA, pattern="basket_events*.parquet", max_bytes=BATCH_BYTES))
    core.run_update(changed, out, cp)
    newest = core.latest_per_key(spark, out, ["user"], changed.schema).select("user", F.inline("basket"))
    return newest.select("user", "fruit_id", "quantity", F.timestamp_micros("added").alias("last_added"))


def run_stream_match_notices(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each pair is appended once, in the batch in which its second half arrives."""
    out, cp = _dirs(spark, "matched_notices", root)
    paid = core.file_stream(spark, base_dir, PAYMENTS_SCHEMA, pattern="payments*.parquet", max_bytes=BATCH_BYTES)
    core.run_append(matched_notices_stream(paid, notice_stream(spark, base_dir)), out, cp)
    return spark.read.parquet(out)


def notice_stream(spark: SparkSession, folder: str) -> DataFrame:
    return core.file_stream(spark, folder, PAYMENT_NOTICES_SCHEMA, pattern="payment_notices*.parquet", max_bytes=BATCH_BYTES)


def run_stream_notifications(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "notifications_stream", root)
    core.run_append(payments.clean_notifications(notice_stream(spark, base_dir)), out, cp)
    return spark.read.parquet(out)


def run_stream_dedup_notifications(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct cleaned notification reaches the sink once, however late a repeat arrives.

    The set of emitted rows lives in the checkpointed state store (it grows with
    the number of distinct notifications).
    """
    out, cp = _dirs(spark, "dedup_notifications", root)
    cleaned = payments.clean_notifications(notice_stream(spark, base_dir))
    core.run_append(dedup_stream(cleaned, ["pay_id", "order_id", "status", "amount"]), out, cp)
    return spark.read.parquet(out)


def run_stream_line_amount_by_status(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out, cp = _dirs(spark, "line_amounts", root)
    lines = core.file_stream(spark, base_dir, PAYMENT_LINES_SCHEMA, pattern="payment_lines*.parquet", max_bytes=BATCH_BYTES)
    core.run_complete(line_amount_by_status_stream(lines), out, cp)
    return core.latest_complete(spark, out, schema_of("status STRING, avg_amount DOUBLE"))


def run_stream_payments_with_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stored history and the live text feed, both read as streams, through one transform into one table."""
    out, cp = _dirs(spark, "payments_with_history", root)
    history = core.file_stream(spark, base_dir, PAYMENTS_SCHEMA, pattern="payments*.parquet", max_bytes=BATCH_BYTES)
    live = core.file_stream(spark, base_dir, PAYMENT_LINES_SCHEMA, pattern="payment_lines*.parquet", max_bytes=BATCH_BYTES)
    core.run_append(payments.merge_payment_feeds(history, live), out, cp)
    return spark.read.parquet(out)


def ingest_payment_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         max_files: int | None = None) -> core.RunReport:
    """Loads each newly arrived raw payment file exactly once into a Parquet table.

    Returns the run report; a run that found no new file is logged as such.
    """
    return ingest_payment_lines(core.text_file_stream(spark, landing, max_files=max_files), table_path, checkpoint)


def ingest_payment_lines(lines: DataFrame, table_path: str, checkpoint: str) -> core.RunReport:
    """The same for a stream of lines (``value``) that name the file they come from (``file_name``)."""
    return core.run_append(ingest_lines_stream(lines), table_path, checkpoint)


INGESTED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + PAYMENTS_SCHEMA.fields)

LOG_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
ERROR_COUNT_SCHEMA = T.StructType([T.StructField("error_tokens", T.LongType())])


def count_error_tokens(spark: SparkSession, folder: str, root: str, trigger: dict | None = None,
                       needle: str = "ERROR", timeout_seconds: int | None = None) -> DataFrame:
    """Counts tokens containing ``needle`` in each micro-batch of arriving text files.

    Deployed with ``trigger={"processingTime": "10 seconds"}`` the counts are per
    ten-second batch; each batch is counted on its own, never cumulatively, and
    one without such a token counts 0.
    """
    lines = core.file_stream(spark, folder, LOG_LINE_SCHEMA, fmt="text", max_files=10)
    core.run_per_batch(error_token_stream(lines, needle), f"{root}/out", f"{root}/checkpoint", trigger,
                       timeout_seconds, summary=lambda batch: batch.agg(F.count(F.lit(1)).alias("error_tokens")))
    return core.all_batches(spark, f"{root}/out", ERROR_COUNT_SCHEMA).select("batch_id", "error_tokens")


# ----------------------------------------------------------------- final results as SQL, for checks in DuckDB

STREAM_QUOTES_TO_TABLE_SQL = "SELECT * FROM quotes"

STREAM_FALLING_DAYS_SQL = "SELECT * FROM quotes WHERE Open > Close"

STREAM_WIDE_RANGE_DAYS_SQL = "SELECT Name, Date, High, Low, High - Low AS spread FROM quotes WHERE High - Low > 10"

STREAM_CLOSE_OPEN_DELTA_SQL = """
SELECT Name, Date, Open, Close, Close - Open AS delta FROM quotes WHERE Close - Open > 10"""

STREAM_PRICE_EXTREMES_SQL = "SELECT Name, min(Close) AS min_close, max(Close) AS max_close FROM quotes GROUP BY Name"

STREAM_AVERAGE_CLOSE_SQL = """
SELECT Name, CAST(SUM(CAST(Close AS DECIMAL(18,6))) AS DOUBLE) / COUNT(Close) AS avg_close FROM quotes GROUP BY Name"""

STREAM_WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l) GROUP BY word"""

STREAM_HOURLY_BASKET_EVENTS_SQL = """
SELECT date_trunc('hour', strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')) AS window_start,
       lower(event) AS event, COUNT(*) AS events
FROM basket_events GROUP BY 1, 2"""

STREAM_NOTIFICATIONS_SQL = payments.CLEAN_NOTIFICATIONS_SQL

STREAM_DEDUP_NOTIFICATIONS_SQL = f"SELECT DISTINCT * FROM ({payments.CLEAN_NOTIFICATIONS_SQL})"

STREAM_LINE_AMOUNT_BY_STATUS_SQL = """
WITH p AS (SELECT string_split(value, ',') AS f FROM payment_lines),
c AS (SELECT f[4] AS status,
             TRY_CAST(NULLIF(regexp_extract(f[3], '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))\\s*$', 1), '') AS DOUBLE) AS amount
      FROM p WHERE len(f) >= 4)
SELECT status, CAST(SUM(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) / COUNT(amount) AS avg_amount
FROM c WHERE amount IS NOT NULL GROUP BY status"""

STREAM_PAYMENTS_WITH_HISTORY_SQL = payments.MERGE_PAYMENT_FEEDS_SQL

STREAM_BASKET_SESSIONS_SQL = """
WITH e AS (SELECT "user", lower(event) AS event, try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS t FROM basket_events),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY "user" ORDER BY t) > INTERVAL 24 HOUR, true) AS opens FROM e WHERE t IS NOT NULL),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY "user" ORDER BY t) AS visit FROM s)
SELECT "user", min(t) AS visit_start, max(t) AS visit_end, count(*) AS events, count(*) FILTER (WHERE event = 'checkout') AS checkouts
FROM v GROUP BY "user", visit"""

STREAM_OPEN_BASKETS_SQL = baskets.OPEN_BASKETS_SQL

STREAM_MATCH_NOTICES_SQL = """
WITH p AS (SELECT pay_id, CAST(try_strptime(created, '%Y-%m-%d') AS DATE) AS payment_date FROM payments),
n AS (SELECT CASE WHEN regexp_full_match(pay_id, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(pay_id) AS BIGINT) END AS pay_id,
             try_strptime(created, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS notice_time, upper(status) AS notice_status FROM payment_notices)
SELECT p.pay_id, payment_date, notice_time, notice_status, CAST(CAST(notice_time AS DATE) - payment_date AS INTEGER) AS days
FROM p JOIN n ON n.pay_id = p.pay_id AND abs(CAST(notice_time AS DATE) - payment_date) <= 30"""
