"""Load and micro-batch identifiers, committed atomically with their rows so that each is applied exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


class ResumeError(RuntimeError):
    """A load or batch conflicts with the table's committed state. Applying it would lose or duplicate rows."""


@dataclass(frozen=True)
class Load:
    """A numbered load and its row count. A replayed load must have the same row count."""

    number: int
    row_count: int

    def is_noted_in(self, properties: Mapping[str, Any]) -> bool:
        """Return whether the table properties record this load as applied."""
        applied_row_count = properties.get("loads", {}).get(str(self.number))
        if applied_row_count not in (None, self.row_count):
            raise ResumeError(
                f"load {self.number} was applied with {applied_row_count} rows and now has {self.row_count}; "
                "deliver late rows under a new load number, or rebuild in a new warehouse"
            )
        return applied_row_count is not None

    def noted_in(self, properties: Mapping[str, Any]) -> dict[str, Any]:
        """Return a copy of the table properties with this load recorded as applied."""
        return {
            **properties,
            "loads": {**properties.get("loads", {}), str(self.number): self.row_count},
        }


@dataclass(frozen=True)
class Batch:
    """A batch of a stream. Spark numbers from 0 for each progress folder, whose id is ``stream``."""

    stream: str
    number: int

    def is_noted_in(self, properties: Mapping[str, Any]) -> bool:
        """Return whether the table properties record this batch as applied. Only the latest batch may be replayed."""
        stream_id, last_batch_id = properties.get("batch", (self.stream, -1))
        if stream_id != self.stream or self.number < last_batch_id:
            raise ResumeError(
                f"batch {self.number} of stream {self.stream} cannot follow batch {last_batch_id} of stream {stream_id}; "
                "restore the progress folder, or rebuild in a new warehouse"
            )
        return self.number == last_batch_id

    def noted_in(self, properties: Mapping[str, Any]) -> dict[str, Any]:
        """Return a copy of the table properties with this batch recorded as applied."""
        return {**properties, "batch": (self.stream, self.number)}


Step = Load | Batch
