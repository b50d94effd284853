"""Event topics and their schemas.

To ingest a topic, declare a `Topic`: the JSON parser and the bronze, dead-letter and
silver tables are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A schema field, defined by its column name and SQL type."""

    column: str
    type: str

    @property
    def key(self) -> str:
        """The JSON key, which is the column name in camelCase."""
        head, *rest = self.column.split("_")
        return head + "".join(word.capitalize() for word in rest)


@dataclass(frozen=True)
class Topic:
    """A stream of JSON messages that share one schema."""

    name: str
    fields: tuple[Field, ...]

    def with_field(self, column: str, sql_type: str) -> Topic:
        """Return a copy of the topic with an added field. Its tables gain the column on their next write."""
        return Topic(self.name, (*self.fields, Field(column, sql_type)))


# Common user, session, location and subscription fields. Timestamps are epoch milliseconds.
_VISITOR_FIELDS = (
    Field("ts", "bigint"),
    Field("session_id", "bigint"),
    Field("auth", "string"),
    Field("level", "string"),
    Field("item_in_session", "int"),
    Field("city", "string"),
    Field("zip", "string"),
    Field("state", "string"),
    Field("user_agent", "string"),
    Field("lon", "double"),
    Field("lat", "double"),
    Field("user_id", "bigint"),
    Field("last_name", "string"),
    Field("first_name", "string"),
    Field("gender", "string"),
    Field("registration", "bigint"),
)
_REQUEST_FIELDS = (
    Field("page", "string"),
    Field("method", "string"),
    Field("status", "int"),
)
_TRACK_FIELDS = (
    Field("artist", "string"),
    Field("song", "string"),
    Field("duration", "double"),
)

LISTENS = Topic("listen_events", _VISITOR_FIELDS + _TRACK_FIELDS)
PAGE_VIEWS = Topic(
    "page_view_events", _VISITOR_FIELDS + _REQUEST_FIELDS + _TRACK_FIELDS
)
LOGINS = Topic(
    "auth_events",
    (*(f for f in _VISITOR_FIELDS if f.column != "auth"), Field("success", "boolean")),
)
STATUS_CHANGES = Topic("status_change_events", _VISITOR_FIELDS)

ACTIVITY_TOPICS = (LISTENS, PAGE_VIEWS)
ACCOUNT_TOPICS = (LOGINS, STATUS_CHANGES)
TOPICS = {topic.name: topic for topic in ACTIVITY_TOPICS + ACCOUNT_TOPICS}
