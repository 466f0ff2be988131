"""Publishing outputs so that readers never see a half-written one.

An output is first written completely to a staging folder beside its final
location (``<parent>/_staging/<name>-<token>``), then moved under its final
name with one rename. A copy already under the final name is moved aside to
``<parent>/_superseded/<name>-<id>`` first, so no earlier output is deleted;
keeping or pruning superseded copies is left to the storage's retention
rules. The staging token is deterministic for a run, so a stopped run that is
started again overwrites its own partial staging output instead of leaving
it behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assayqc.sources import fs
from assayqc.sources.csv import write_csv

STAGING = "_staging"
SUPERSEDED = "_superseded"


def _split(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    parent, _, base = path.rpartition("/")
    return parent, base


def staging_path(final: str, token: str) -> str:
    parent, base = _split(final)
    return f"{parent}/{STAGING}/{base}-{token}"


def publish_staged(spark: SparkSession, staged: str, final: str) -> None:
    """Move a completely written ``staged`` output under its ``final`` name."""
    parent, base = _split(final)
    if fs.exists(spark, final):
        fs.rename(spark, final, f"{parent}/{SUPERSEDED}/{base}-{uuid.uuid4().hex[:12]}")
    fs.rename(spark, staged, final)


RUN_MARKER = "_RUN"


def published_by(spark: SparkSession, final: str) -> str | None:
    """The run token recorded inside the output under ``final``, if any."""
    return fs.read_text(spark, f"{final.rstrip('/')}/{RUN_MARKER}")


def write_atomically(spark: SparkSession, df: DataFrame, final: str, token: str | None = None,
                     writer=write_csv, on_step=None) -> bool:
    """Write ``df`` with ``writer`` to staging, then publish it under ``final``.

    With a ``token`` the step is idempotent: if ``final`` already holds the
    output of the same token (a restarted run whose earlier attempt got this
    far), nothing is written and False is returned. ``on_step`` is called
    with ("staged", final) between the staging write and the rename.
    """
    if token is not None and published_by(spark, final) == token:
        return False
    token = token or uuid.uuid4().hex[:12]
    staged = staging_path(final, token)
    writer(df, staged)
    fs.write_text(spark, f"{staged}/{RUN_MARKER}", token)
    if on_step is not None:
        on_step("staged", final)
    publish_staged(spark, staged, final)
    return True


def write_counted(spark: SparkSession, df: DataFrame, final: str, token: str | None = None,
                  writer=write_csv, on_step=None) -> int | None:
    """:func:`write_atomically`, returning the rows written, counted during the write itself.

    The count is an observed metric of the writing job, so the data is read
    once and nothing is cached. Returns None when the output of ``token`` was
    already in place and nothing was written.
    """
    observation = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if not write_atomically(spark, observed, final, token, writer, on_step):
        return None
    return int(observation.get["rows"])


def dated_name(name: str, run_date: dt.date | str | None = None) -> str:
    """``<name>_<yyyy-mm-dd>`` for the run date (today by default)."""
    if run_date is None:
        run_date = dt.date.today()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return f"{name}_{run_date.isoformat()}"


def publish_dated_report(spark: SparkSession, df: DataFrame, publish_root: str, name: str,
                         run_date: dt.date | str | None = None, token: str | None = None, on_step=None) -> str:
    """Publish ``df`` as ``<publish_root>/<name>_<run date>``.

    A same-day rerun replaces that day's copy; copies of other days stay.
    Returns the published path.
    """
    final = f"{publish_root.rstrip('/')}/{dated_name(name, run_date)}"
    write_atomically(spark, df, final, token, on_step=on_step)
    return final


def published_copies(spark: SparkSession, publish_root: str) -> list[str]:
    """Names of the copies under ``publish_root`` (staging and superseded areas excluded)."""
    return [n for n in fs.list_names(spark, publish_root) if not n.startswith("_")]
