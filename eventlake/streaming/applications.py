"""Registry of the streaming applications that consume the message log, by output name."""

import os
from collections.abc import Callable
from datetime import timedelta

from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.search_index import http_sender
from eventlake.streaming import (
    intake,
    late_events,
    live_metrics,
    pipeline,
    serving,
    users,
)
from eventlake.streaming.runner import Application, Output

WatermarkedApplication = Callable[[MessageLog, Lake, timedelta], Output]

MAIN_OUTPUTS = ("bronze", "silver", "running_counts")


def _ignore_lateness(application: Application) -> WatermarkedApplication:
    return lambda log, lake, lateness: application(log, lake)


def _search_index_output(log: MessageLog, lake: Lake, lateness: timedelta) -> Output:
    """Build the search index output.

    The URL and credentials come from environment variables, to keep them off the command line.
    """
    settings = (
        os.environ[f"EVENTLAKE_INDEX_{name}"]
        for name in ("URL", "USERNAME", "PASSWORD")
    )
    return serving.index_output(log, lake, http_sender(*settings), lateness=lateness)


APPLICATIONS: dict[str, WatermarkedApplication] = {
    "bronze": _ignore_lateness(pipeline.bronze_output),
    "silver": pipeline.silver_output,
    "running_counts": pipeline.changelog_output,
    "current_counts": serving.upsert_output,
    "search_index": _search_index_output,
    "late_events": late_events.late_output,
    "valid_events": _ignore_lateness(intake.valid_events_output),
    "quarantine": _ignore_lateness(intake.quarantine_output),
    "enriched_events": _ignore_lateness(intake.enrichment_output),
    "distinct_counts": live_metrics.distinct_counts_output,
    "daily_metrics": _ignore_lateness(live_metrics.daily_metrics_output),
    "live_users": live_metrics.live_users_output,
    "live_trends": live_metrics.live_trends_output,
    "sessions": users.sessions_output,
    "user_states": _ignore_lateness(users.user_states_output),
    "attributed_purchases": users.attribution_output,
}
