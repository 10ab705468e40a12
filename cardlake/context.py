"""Session settings and the shared folder that jobs write to.

The warehouse is defined in UTC: dates of alerts, months of the fact and the
cut to whole seconds are all UTC. Jobs write their tables below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster),
so that written tables and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone every stamp is defined in."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is read from
    the session. Only a local session without one gets a fresh folder of its
    own, as in tests; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cardlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder below the shared folder for one run of ``job``."""
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def as_timestamp(now: dt.datetime | str | None) -> dt.datetime:
    """Normalise a ``now`` argument to an aware UTC datetime; None is the wall clock."""
    if now is None:
        return dt.datetime.now(UTC).replace(microsecond=0)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=UTC)
    return now.astimezone(UTC)
