"""Event type constants and column expressions for event filtering, blank key checks and bot detection."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, ltrim, when

# Event types used in reports. A star is recorded as a WatchEvent.
PUSH = "PushEvent"
CREATE = "CreateEvent"
PULL_REQUEST = "PullRequestEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
RELEASE = "ReleaseEvent"

# The marker in app logins, known bots without the marker, and the actor type labels.
BOT_MARKER = "[bot]"
UNMARKED_BOTS = ("Copilot", "web-flow", "github-actions")
BOT_LABEL = "Automation & Bots"
HUMAN_LABEL = "Human Developers"


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only ASCII whitespace. The result is never null."""
    return isnull(text) | (ltrim(text, lit(string.whitespace)) == "")


def is_bot(login: Column) -> Column:
    """Check whether a login belongs to a bot. Matching is case-sensitive, and a null login returns false."""
    return login.isNotNull() & (login.contains(BOT_MARKER) | login.isin(*UNMARKED_BOTS))


def is_human(login: Column) -> Column:
    """Check whether a login is non-null, non-empty and not a bot."""
    return login.isNotNull() & (login != "") & ~is_bot(login)


def actor_type(login: Column) -> Column:
    """Return ``BOT_LABEL`` for bot logins and ``HUMAN_LABEL`` otherwise."""
    return when(is_bot(login), BOT_LABEL).otherwise(HUMAN_LABEL)


def is_event(event_type: str, *actions: str) -> Column:
    """Check whether an event matches ``event_type`` and, if provided, one of ``actions``."""
    matches_type = col("type") == event_type
    return (
        matches_type & col("payload.action").isin(*actions) if actions else matches_type
    )
