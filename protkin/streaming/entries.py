"""Streaming jobs over the feed of new and revised proteins.

Late deliveries are never dropped, and results do not depend on arrival order or batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    floor,
    isnull,
    size,
    unix_micros,
    unix_seconds,
)

from protkin.concurrency import run_concurrently
from protkin.functions.domains import domain_list
from protkin.operators.donor_index import DonorIndex
from protkin.operators.proteins import get_latest_deliveries
from protkin.scratch import materialize, save
from protkin.sources.store import Commit, TableStore
from protkin.streaming.runner import StreamJob

LATEST_ENTRIES = "latest_entries"
QUARANTINED_DELIVERIES = "quarantined_deliveries"
ANNOTATED_DELIVERIES = "annotated_deliveries"
DAILY_INTAKE = "daily_intake"
DAILY_ACCESSIONS = "daily_accessions"

# A delivery is late if it arrives more than this long after it was published.
LATENESS_THRESHOLD = timedelta(hours=1)

_SECONDS_PER_DAY = 86_400


def latest_entries(feed: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains each protein's latest version and ``deliveries`` count.

    The stored table is the only state: each batch is merged with the existing rows by accession.
    """

    def upsert_versions(batch_df: DataFrame, commit: Commit) -> None:
        versions = batch_df.selectExpr("* EXCEPT (received_at)", "1L AS deliveries")
        if commit.has(LATEST_ENTRIES):
            existing_df = commit.read(LATEST_ENTRIES)
            batch_keys = batch_df.select("accession").distinct()
            versions = versions.unionByName(
                existing_df.join(batch_keys, "accession", "semi")
            )
        latest_df = get_latest_deliveries(versions, deliveries=F.sum("deliveries"))
        run_concurrently(
            store.spark,
            lambda: commit.upsert(LATEST_ENTRIES, latest_df, "accession"),
            lambda: commit.append(
                QUARANTINED_DELIVERIES, batch_df.filter("accession IS NULL")
            ),
        )

    return StreamJob("latest_entries", feed, store, upsert_versions)


def annotate_arrivals(
    feed: DataFrame, donor_index: DonorIndex, store: TableStore
) -> StreamJob:
    """Build a job that appends each delivery with its own label or its most similar donor's."""

    def append_annotations(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(
            ANNOTATED_DELIVERIES, donor_index.annotate(batch_df).drop("ec_number")
        )

    deliveries = feed.filter("accession IS NOT NULL").select(
        "delivery_id",
        "accession",
        "ec_number",
        domain_list("interpro").alias("domains"),
    )
    return StreamJob("annotate_arrivals", deliveries, store, append_annotations)


def daily_intake(feed: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that counts deliveries, distinct proteins and quality issues per UTC publish day.

    The query itself is stateless. Previously seen accessions are stored in a table partitioned by
    day, and each batch reads only the partitions for its own days, however late the data arrives.
    """
    # Epoch days are independent of the session time zone.
    epoch_day = floor(unix_seconds("published_at") / _SECONDS_PER_DAY).cast("int")
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    quality_flags = {
        "unannotated": isnull("ec_number"),
        "without_domains": size(domain_list("interpro")) == 0,
        "late": delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1),
    }
    key_cols = ["publish_day", "accession"]
    flagged_df = feed.withColumns(
        {"publish_day": date_from_unix_date(epoch_day), **quality_flags}
    )

    def upsert_counts(batch_df: DataFrame, commit: Commit) -> None:
        batch_table = save(batch_df, days=collect_set("publish_day"))
        in_batch_days = col("publish_day").isin(batch_table.totals["days"])
        new_keys = (
            batch_table.frame.select(*key_cols)
            .filter("accession IS NOT NULL")
            .distinct()
        )
        if commit.has(DAILY_ACCESSIONS):
            existing_keys = commit.read(DAILY_ACCESSIONS).filter(in_batch_days)
            new_keys = materialize(new_keys.join(existing_keys, key_cols, "anti"))
        flags = (f"bigint({name}) AS {name}" for name in quality_flags)
        counts = batch_table.frame.selectExpr(
            "publish_day", "1L deliveries", "0L proteins", *flags
        )
        if commit.has(DAILY_INTAKE):
            counts = counts.union(commit.read(DAILY_INTAKE).filter(in_batch_days))
        new_protein_counts = new_keys.selectExpr("publish_day", "1L AS proteins")
        daily_totals = (
            counts.unionByName(new_protein_counts, allowMissingColumns=True)
            .groupBy("publish_day")
            .agg(
                *(expr(f"nvl(sum({name}), 0) AS {name}") for name in counts.columns[1:])
            )
        )
        run_concurrently(
            store.spark,
            lambda: commit.append(
                DAILY_ACCESSIONS, new_keys, partitioned_by="publish_day"
            ),
            lambda: commit.upsert(DAILY_INTAKE, daily_totals, "publish_day"),
        )

    return StreamJob(
        "daily_intake",
        flagged_df.select(*key_cols, *quality_flags),
        store,
        upsert_counts,
    )
