"""Catalog of all staging jobs."""

from fleetloom.plans.staging import SnapshotJob
from fleetloom.staging.accounts import ACCOUNT
from fleetloom.staging.activity import JOB_ACTIVITY, PATCH_ACTIVITY
from fleetloom.staging.alerts import ALERTS
from fleetloom.staging.assets import HARDWARE_ASSETS
from fleetloom.staging.devices import DEVICES
from fleetloom.staging.lifecycle import OS_LIFECYCLE
from fleetloom.staging.sites import SITES
from fleetloom.staging.variables import VARIABLES

STAGING_JOBS = (
    ACCOUNT,
    SITES,
    VARIABLES,
    DEVICES,
    PATCH_ACTIVITY,
    JOB_ACTIVITY,
    ALERTS,
    OS_LIFECYCLE,
    HARDWARE_ASSETS,
)

SNAPSHOT_JOBS = tuple(job for job in STAGING_JOBS if isinstance(job, SnapshotJob))
