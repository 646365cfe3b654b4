"""Registry of live views over the action stream and the streaming job that maintains them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sluiceway.functions.times import seconds
from sluiceway.operators.metrics import Report
from sluiceway.plans.actions import live_panes, live_state, live_windows
from sluiceway.plans.actions.feed import LiveView, keep_view

LIVE_VIEWS: dict[str, LiveView] = {
    "first-deliveries": live_windows.first_deliveries,
    "hourly-users": live_windows.hourly_users,
    "daily-team-scores": live_windows.daily_team_scores,
    "play-sessions": live_windows.play_sessions,
    "boosted-spans": live_windows.boosted_spans,
    "idle-alerts": live_windows.idle_alerts,
    "reordered-actions": live_windows.reordered_actions,
    "score-history": live_panes.score_history,
    "every-fifth-action": live_panes.every_fifth_action,
    "full-or-old-panes": live_panes.full_or_old_panes,
    "slowing-panes": live_panes.slowing_panes,
    "team-highlights": live_panes.team_highlights,
    "session-history": live_panes.session_history,
    "team-changes": live_state.team_changes,
    "score-milestones": live_state.score_milestones,
    "team-rosters": live_state.team_rosters,
    "delivery-batches": live_state.delivery_batches,
}


def run_live_view(
    spark: SparkSession,
    *,
    view: str,
    source: str,
    output: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Apply a live view, such as play-sessions or idle-alerts, to an actions topic and append to a table."""
    if view not in LIVE_VIEWS:
        raise ValueError(f"unknown view {view!r}; choose among {list(LIVE_VIEWS)}")
    return keep_view(
        LIVE_VIEWS[view], spark, source, output, checkpoint, seconds(interval_seconds)
    )
