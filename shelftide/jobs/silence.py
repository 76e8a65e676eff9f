"""Persist alerts for platforms that have stopped delivering data.

`silence_alerts` holds each alert's current state. `silence_events` gets one row whenever an alert is raised, closed
or withdrawn. Both are updated in the same commit, so consumers see each event exactly once, even across restarts.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from shelftide.jobs.logs import with_commit_number
from shelftide.operators import silence
from shelftide.session import materialize_small_table
from shelftide.sources.store import Draft, Store

log = logging.getLogger(__name__)

MAX_LOGGED_EVENTS = 20

_EVALUATED_THROUGH = "judged_through"


def write_alerts(draft: Draft, end_date: date | None = None) -> None:
    """Update alerts from the stored `delivery_days` through `end_date` or the last evaluated date, whichever is later.

    `end_date` defaults to the day before the latest arrival from any platform: the last day known to have ended.
    """
    delivery_days = draft.read("delivery_days")
    end_date = (
        end_date
        or delivery_days.agg(date_sub(F.max("last_arrival"), 1)).first()[0]
        or date.min
    )
    end_date = max(
        end_date,
        date.fromisoformat(
            draft.noted("silence_alerts", _EVALUATED_THROUGH) or str(date.min)
        ),
    )
    alerts = materialize_small_table(
        silence.find_collection_gaps(delivery_days, end_date)
    )
    previous_alerts = (
        draft.read("silence_alerts") if "silence_alerts" in draft else alerts.limit(0)
    )
    events = materialize_small_table(
        with_commit_number(draft, silence.alert_events(previous_alerts, alerts))
    )
    draft.write("silence_alerts", alerts)
    draft.note("silence_alerts", _EVALUATED_THROUGH, str(end_date))
    if "silence_events" not in draft or not events.isEmpty():
        draft.append("silence_events", events)
    for event in events.take(MAX_LOGGED_EVENTS):
        log.warning(
            "%s silent from %s: alert %s",
            event.platform,
            event.silent_from,
            event.event,
        )


def check_silence(store: Store, end_date: date) -> DataFrame:
    """Update alerts without new data and return the open ones. Streams run no batch when all platforms are silent."""
    with store.commit() as draft:
        write_alerts(draft, end_date)
    return store.read("silence_alerts").filter("resumed_on IS NULL")
