"""Column layout of a dimension: key, tracked attributes and audit columns."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Open end of a version that is still valid.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


@dataclass(frozen=True)
class DimensionSpec:
    """Names of the columns that the dimension operators read and write.

    ``key`` identifies a member (one column), ``attributes`` are the tracked
    values, ``updated`` is the change timestamp of the current table and
    ``start``/``end``/``current`` describe a version in the history table.
    """

    key: str = "customer_id"
    attributes: tuple[str, ...] = (
        "first_name",
        "last_name",
        "email",
        "street",
        "city",
        "state",
        "country",
    )
    updated: str = "update_timestamp"
    start: str = "start_time"
    end: str = "end_time"
    current: str = "is_current"
    action: str = "change_action"
    is_update: str = "change_is_update"
    commit: str = "commit_time"
    dml: str = "dml_type"

    @property
    def dimension_columns(self) -> list[str]:
        return [self.key, *self.attributes, self.updated]

    @property
    def history_columns(self) -> list[str]:
        return [self.key, *self.attributes, self.start, self.end, self.current]

    @property
    def change_set_columns(self) -> list[str]:
        return [*self.history_columns, self.dml]

    @property
    def feed_columns(self) -> list[str]:
        return [*self.dimension_columns, self.action, self.is_update]


CUSTOMER = DimensionSpec()
