"""Batch jobs that keep and inspect the serving table from the keyed changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import changelog as cl
from fleetpulse.operators import clusters
from fleetpulse.operators import messages as msg
from fleetpulse.operators.serving import position_feed
from fleetpulse.plans import writers
from fleetpulse.session import new_run_folder
from fleetpulse.sources import tables


def synced_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The serving table after the changelog sync, and the quarantined records (not written)."""
    return cl.sync_serving_table(tables.bus_state(spark, base_dir), tables.bus_changelog(spark, base_dir))


def sync_serving_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the changelog to the serving table and commit the result as a new table version.

    Rejected records are written to a quarantine beside the table. Applying
    the same records again yields the same table.
    """
    root = new_run_folder(spark, "serving-sync")
    table, rejects = synced_table(spark, base_dir)
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return writers.commit_table(table, f"{root}/serving")


def serving_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight-column serving row of every accepted changelog record."""
    return cl.serving_rows(tables.bus_changelog(spark, base_dir))


def changelog_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buses the changelog deletes, because a tombstone is their last applicable record."""
    return cl.changelog_deletes(tables.bus_state(spark, base_dir), tables.bus_changelog(spark, base_dir))


def serving_table_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which buses one sync inserts, updates or deletes."""
    table, _ = synced_table(spark, base_dir)
    return cl.table_changes(tables.bus_state(spark, base_dir), table)


def serving_table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the map showed for a bus at any moment: every version of every serving-table row."""
    return cl.table_versions(tables.bus_state(spark, base_dir), tables.bus_changelog(spark, base_dir))


def changelog_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted records whose key names another bus than their payload."""
    return cl.key_mismatches(tables.bus_changelog(spark, base_dir))


def synced_map_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density clusters at the default zoom of the table after a changelog sync."""
    table, _ = synced_table(spark, base_dir)
    return clusters.density_clusters(position_feed(table))


def serving_table_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill: the serving table after applying the whole raw message log, in arrival order.

    The batch form of the live tracking service, for rebuilding the table
    after an outage or checking the live table against the log.
    """
    keyed = msg.keyed_messages(tables.bus_messages(spark, base_dir)).select("seq", "bus_key", "value")
    table, _ = cl.apply_messages(tables.bus_state(spark, base_dir), keyed)
    return table
