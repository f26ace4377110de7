"""Current fleet dashboard mart, with one row per device."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros, when

from fleetloom.functions.times import DEFAULT_AS_OF
from fleetloom.history.sites import validate_listings
from fleetloom.marts.devices import LABELS, is_end_of_life
from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import skew_join
from fleetloom.plans.incremental import IncrementalRun, plan_pending_runs
from fleetloom.session import materialize
from fleetloom.sinks.ledger import Ledger
from fleetloom.sinks.publish import publish_to_catalog
from fleetloom.sinks.retention import vacuum_stale_copies
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.arrivals import compute_listing_digest
from fleetloom.sources.landing import read_landed
from fleetloom.sources.pages import NEXT_PAGE_URL, parse_pages
from fleetloom.sources.records import device_records_from_pages
from fleetloom.staging.devices import NULL_PLACEHOLDERS, staged_devices
from fleetloom.staging.lifecycle import OS_LIFECYCLE, with_eol_date

PUBLISHED_NAME = "marts.current_fleet"

_FEEDS = ["device_snapshots", "device_pages"]
_JOB_NAME = "publish_current_fleet"
_LISTING_KEYS = ["account_uid", "pulled_at"]
_DISPLAY_COLUMNS = [name for name in LABELS if name not in ("eol_date", "is_eol")]


def publish_current_fleet(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    pulls_per_run: int | None = None,
    view: str | None = None,
) -> DataFrame:
    """Refresh 'marts.current_fleet' with the devices in each account's latest accepted listing.

    Archived listings are always accepted. Landed listings are accepted if complete; otherwise they
    are quarantined and their account is flagged ``is_stale``. Any backlog is processed in one
    refresh, and the last two pulls in one refresh each. ``view`` names a Spark catalog view that
    tracks the table. Table copies written and then superseded by this call are vacuumed; for those
    written by earlier calls, the ledger reports file and byte counts.
    """
    target = Warehouse(spark, warehouse)
    staged = target.table("staging.current_fleet")
    published = target.table(PUBLISHED_NAME)
    feeds_digest = compute_listing_digest(spark, landing, OS_LIFECYCLE.inputs)

    def publish(ledger: Ledger) -> None:
        progress = {
            "staged": staged.version(),
            "feeds": feeds_digest,
            "as_of": as_of.isoformat(),
        }
        if published.progress() != progress:
            with ledger.step(_JOB_NAME, "replace_table") as step:
                dashboard = _build_dashboard(
                    staged.read(), OS_LIFECYCLE.stored(landing, target), as_of
                )
                step.row_count = published.replace(dashboard, progress)
            for table in (staged, published):
                vacuum_stale_copies(table, ledger, _JOB_NAME)
        if view:
            publish_to_catalog(target, PUBLISHED_NAME, view)

    with target.run() as ledger:
        if published.progress().get("feeds") != feeds_digest:
            OS_LIFECYCLE.run(landing, target, ledger)
        runs = plan_pending_runs(landing, _FEEDS, staged, pulls_per_run, singly=2)
        for run in runs:
            with ledger.step(_JOB_NAME, "stage") as step:
                # A corrected listing may now be rejected, requiring a fallback to an older one.
                full_inputs = [
                    read_landed(spark, landing, feed)
                    for feed in _FEEDS
                    if run.replaces_files
                ]
                listings, rejected = _build_listings(*(full_inputs or run.inputs))
                target.quarantine("device_listings", rejected)
                if staged.exists():
                    listings = listings.unionByName(
                        _drop_invalidated_rows(staged.read(), run, listings)
                    )
                step.row_count = staged.replace(
                    _get_latest_listings(listings), run.progress
                )
            publish(ledger)
        if not runs:
            publish(ledger)
    return published.read()


def _drop_invalidated_rows(
    stored: DataFrame, run: IncrementalRun, listings: DataFrame
) -> DataFrame:
    """Drop the ``stored`` rows invalidated by a rewritten or replaced file.

    A pull whose files all still exist is simply reread. A missing file may have expired, so in that
    case the stored listing is replaced only by a landed listing that is complete without the file.
    """
    if not run.replaces_files:
        return stored
    rewritten_pulls = run.arrivals.bereft.intersection(run.pulls) - run.arrivals.expired
    complete = listings.filter("is_landed AND uid IS NOT NULL").select(
        *_LISTING_KEYS, "is_landed"
    )
    retained = stored.filter(~unix_micros("pulled_at").isin(rewritten_pulls))
    return skew_join(retained, complete.distinct(), complete.columns, "left_anti")


def _build_listings(
    archive: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to stage and the rejected listings.

    The rows to stage are the accepted devices plus a null-uid marker for each rejected listing.
    """
    records = archive.unionByName(
        device_records_from_pages(pages), allowMissingColumns=True
    )
    devices = materialize(
        staged_devices(
            records.filter(~records.uid.isin(*NULL_PLACEHOLDERS))
        ).selectExpr(
            *_LISTING_KEYS,
            "page_id IS NOT NULL AS is_landed",
            "page_id",
            "item_no",
            *_DISPLAY_COLUMNS
        )
    )
    page_links = parse_pages(pages, next_url=NEXT_PAGE_URL).drop("body")
    validation_input = page_links.unionByName(
        devices.filter("is_landed").select(*_LISTING_KEYS, "uid"), True
    )
    rejected = materialize(
        validate_listings(validation_input, "uid", "no_devices").filter(
            "reason IS NOT NULL"
        )
    )
    rejection_markers = rejected.selectExpr(*_LISTING_KEYS, "true AS is_landed")
    accepted = skew_join(
        devices, rejection_markers, rejection_markers.columns, "left_anti"
    )
    return accepted.unionByName(rejection_markers, allowMissingColumns=True), rejected


def _get_latest_listings(df: DataFrame) -> DataFrame:
    """Return the devices in each account's latest accepted listing, plus its latest rejection."""
    listing_order = when(df.uid.isNotNull(), struct("pulled_at", "is_landed"))
    ranked = df.withColumn("listing", listing_order)
    latest_by_account = ranked.groupBy("account_uid").agg(
        F.max("listing").alias("newest")
    )
    current = skew_join(ranked, latest_by_account, ["account_uid"]).filter(
        "uid IS NULL OR listing = newest"
    )
    order = ["pulled_at", "page_id", "item_no"]
    return latest_per_key(current.select(df.columns), ["account_uid", "uid"], order)


def _build_dashboard(staged: DataFrame, releases: DataFrame, as_of: date) -> DataFrame:
    latest_by_account = staged.groupBy("account_uid").agg(
        F.max("pulled_at").alias("listed_at")
    )
    devices = skew_join(
        staged.filter("uid IS NOT NULL"), latest_by_account, ["account_uid"]
    )
    devices_with_eol = with_eol_date(devices, releases).withColumn(
        "is_eol", is_end_of_life(as_of)
    )
    return devices_with_eol.selectExpr(
        *_LISTING_KEYS, "listed_at > pulled_at AS is_stale", *LABELS
    )
