"""Streaming jobs that maintain tables from rating events.

Every job takes a streaming DataFrame of events and a ``folder`` for its tables and checkpoints.
The final table contents do not depend on arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, struct, when, xxhash64

from starcast.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from starcast.jobs.rating_store import RatingStore
from starcast.operators.events import (
    unique_events,
    unusable_events,
    usable_events,
    winning_events,
)
from starcast.operators.ratings import explode_by_side, filter_valid_ratings
from starcast.operators.skew import lookup, union_all
from starcast.schemas import BUSINESS, PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize
from starcast.sources.stored_table import StoredTable
from starcast.streaming.runner import (
    StreamJob,
    foreach_batch_writer,
    union_with_new_flag,
)


def ingest_ratings(events: DataFrame, folder: str) -> StreamJob:
    """Write deduplicated valid events to ``table``, partitioned by UTC day, and invalid events to ``quarantine``.

    An event is ``late`` if it was received more than an hour after its event time.
    """
    spark = events.sparkSession
    event_time = col("event_time")
    valid_events = unique_events(events).select(
        "event_id",
        *PAIR_KEYS,
        "stars",
        event_time,
        utc_date(event_time).alias("event_day"),
        (micros_between(event_time, col("received_at")) > MICROS_PER_HOUR).alias(
            "late"
        ),
    )
    # Salt each day to parallelize a batch skewed towards one day, without a file per task for every late day.
    writers_per_day = max(2, spark.sparkContext.defaultParallelism // 4)
    partitioned_events = valid_events.repartition(
        "event_day", pmod(xxhash64("event_id"), writers_per_day)
    )
    sinks = {
        "table": partitioned_events.writeStream.partitionBy("event_day"),
        "quarantine": unusable_events(events).writeStream,
    }
    writers = [
        writer.format("parquet").options(
            path=f"{folder}/{name}", checkpointLocation=f"{folder}/progress/{name}"
        )
        for name, writer in sinks.items()
    ]

    def read_events() -> DataFrame:
        return (
            spark.read.schema(valid_events.schema)
            .parquet(f"{folder}/table")
            .select(valid_events.columns)
        )

    return StreamJob(spark, writers, read_events)


def track_latest_ratings(events: DataFrame, folder: str) -> StreamJob:
    """Track each pair's latest event and event count. A late-arriving rating never overwrites a newer one."""
    latest_events = winning_events(unique_events(events))
    table = StoredTable(events.sparkSession, f"{folder}/table")
    table.create_if_absent(latest_events.schema, PAIR_KEYS)
    writer = foreach_batch_writer(
        latest_events,
        folder,
        lambda batch, version: table.upsert(batch, version=version),
        "update",
    )
    return StreamJob(table.spark, [writer], table.read)


def track_business_means(
    events: DataFrame, ratings: DataFrame, folder: str
) -> StreamJob:
    """Track each business's ``rater_mean`` and ``distinct_mean``, initialized from the stored ``ratings``.

    A batch shuffles only its own rows, even when it updates the most rated business.
    """
    store = RatingStore(events.sparkSession, folder, sides=[BUSINESS])
    store.start(ratings)

    def read_means() -> DataFrame:
        columns = (
            BUSINESS,
            "n_ratings AS n_raters",
            "rater_mean",
            "distinct_mean",
            "n_events",
        )
        return store.stats(BUSINESS).selectExpr(*columns)

    return StreamJob(
        store.spark,
        [foreach_batch_writer(unique_events(events), folder, store.add)],
        read_means,
    )


def track_cold_start_exits(
    events: DataFrame, ratings: DataFrame, folder: str
) -> StreamJob:
    """Track the first event and ``n_rated`` of each user and business that is absent from ``ratings``.

    IDs in the ``known`` table are filtered out of each batch first, so no history is stored for them. The
    ``partners`` table holds the distinct user-business pairs of the remaining IDs, so the stream itself is stateless.
    """
    spark = events.sparkSession
    keys = ["side", "id"]
    interaction_keys = ["side", "id", *PAIR_KEYS]
    known_table, partners_table, table = (
        StoredTable(spark, f"{folder}/{name}")
        for name in ("known", "partners", "table")
    )
    if not known_table.exists():
        known_table.overwrite(
            explode_by_side(filter_valid_ratings(ratings)).distinct(), keys
        )
    partners_table.create_if_absent(
        "side string, id string, user_id string, business_id string", interaction_keys
    )
    table.create_if_absent(
        "side string, id string, first_event_id bigint, first_time timestamp, n_rated bigint",
        keys,
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        events_by_side = explode_by_side(batch, *batch.columns)
        known_ids = known_table.matching(events_by_side.select(keys).distinct())
        cold_start_events = materialize(
            lookup(events_by_side, known_ids, keys, "left_anti"), "cold"
        )
        interactions = cold_start_events.select(interaction_keys).distinct()
        new_interactions = union_with_new_flag(
            partners_table.matching(interactions, version), interactions
        ).filter("is_new")
        # Duplicates cannot change a minimum, so no event deduplication state is needed.
        first_event = F.min(
            when(isnotnull("first_time"), struct("first_time", "first_event_id"))
        )
        input_dfs = [
            table.matching(cold_start_events.select(keys).distinct(), version),
            cold_start_events,
            new_interactions.withColumn("n_rated", lit(1)),
        ]
        updates = (
            union_all(input_dfs)
            .groupBy(keys)
            .agg(first_event.alias("first"), F.sum("n_rated").alias("n_rated"))
        )
        run_concurrently(
            spark,
            lambda: partners_table.append(new_interactions, version),
            lambda: table.upsert(updates.select("*", "first.*"), version=version),
        )

    valid_events = usable_events(events).selectExpr(
        *PAIR_KEYS, "event_time AS first_time", "event_id AS first_event_id"
    )
    return StreamJob(
        spark, [foreach_batch_writer(valid_events, folder, process_batch)], table.read
    )
