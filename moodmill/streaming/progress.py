"""Training progress, saved together with the models so that the two stay consistent."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any


@dataclass(frozen=True)
class Progress:
    """The last processed ``(epoch, batch_id)`` and all processed batch ids as inclusive ranges."""

    position: tuple[int, int] | None = None
    batch_ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def restore(cls, metadata: dict[str, Any]) -> Progress:
        """Deserialize the output of ``notes``, or return empty progress if none was recorded."""
        if metadata.get("position") is None:
            return cls()
        return cls(
            tuple(metadata["position"]), tuple(map(tuple, metadata["batch_ranges"]))
        )

    def notes(self) -> dict[str, Any]:
        return asdict(self)

    def covers(self, epoch: int, batch_id: int) -> bool:
        """Return whether this batch's rows in this epoch have already been processed.

        Assumes that each epoch processes its batches in ascending order.
        """
        return self.position is not None and (epoch, batch_id) <= self.position

    def is_new(self, batch_id: int) -> bool:
        """Return True if no rows of this batch have been processed in any epoch."""
        return not any(first <= batch_id <= last for first, last in self.batch_ranges)

    def after(self, epoch: int, *batch_ids: int) -> Progress:
        """Return a copy with these batches marked as processed for this epoch."""
        ranges: list[tuple[int, int]] = []
        for first, last in sorted([*self.batch_ranges, *zip(batch_ids, batch_ids)]):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1] = (ranges[-1][0], max(last, ranges[-1][1]))
            else:
                ranges.append((first, last))
        return Progress((epoch, max(batch_ids)), tuple(ranges))
