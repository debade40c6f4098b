"""Tracking of processed batches. The ledger is committed atomically with the table's data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from wardwatch.schemas import FILE_ORDER
from wardwatch.sources.extracts import Extract


class Ledger:
    """Tracks the IDs of a table's merged and rejected files or loads, stored as ranges."""

    def __init__(self, progress: dict, order: Sequence[str]):
        self._progress = progress
        self._series = order[0]

    @property
    def applied(self) -> set[int]:
        return self._numbers("applied")

    @property
    def refused(self) -> set[int]:
        return self._numbers("refused")

    def record(self, applied: Collection[int], refused: Collection[int] = ()) -> None:
        applied = self.applied.union(applied)
        refused = self.refused.union(refused) - applied
        self._progress[self._series] = {
            "applied": _compress_to_ranges(applied),
            "refused": _compress_to_ranges(refused),
        }

    def _numbers(self, status: str) -> set[int]:
        entries = self._progress.get(self._series, {}).get(status, ())
        ranges = (
            entry if isinstance(entry, list) else [entry, entry] for entry in entries
        )
        return {
            batch_id for first, last in ranges for batch_id in range(first, last + 1)
        }


class ExtractLedger(Ledger):
    """A ledger that also tracks each extract's last merged signature and content digest by name."""

    def __init__(self, progress: dict):
        super().__init__(progress, FILE_ORDER)

    @property
    def refused_names(self) -> list[str]:
        return self._progress.get("refused_extracts", [])

    def unread(self, extracts: Collection[Extract]) -> list[Extract]:
        """Return the extracts that are new, were rejected or were modified since being merged."""
        return [e for e in extracts if self._entry(e.name)["signature"] != e.signature]

    def number(self, extracts: Collection[Extract]) -> dict[Extract, int]:
        """Assign each extract the ``file_id`` that determines its merge order.

        The ID defaults to the number in the extract's name. If that is missing or already used,
        the extract is ordered after all merged ones, and subsequent extracts remain after it.
        """
        used_ids, file_ids = self.applied, {}
        max_id = max(used_ids, default=0)
        renumbered = False
        for extract in sorted(
            extracts, key=lambda e: (e.number is None, e.number, e.name)
        ):
            file_id = extract.number
            if (
                file_id is None
                or file_id in used_ids
                or (renumbered and file_id <= max_id)
            ):
                file_id, renumbered = max_id + 1, True
            used_ids.add(file_id)
            file_ids[extract], max_id = file_id, max(max_id, file_id)
        return file_ids

    def has_merged(self, extract: Extract, digest: int) -> bool:
        """Check whether the digest matches the last one merged for the extract's name or number."""
        if (last_digest := self._entry(extract.name)["digest"]) is not None:
            return last_digest == digest
        return (
            extract.number is not None
            and (extract.number, digest) in self._numbered_contents
        )

    def remember(
        self, accepted: dict[Extract, int], refused: Collection[Extract]
    ) -> None:
        """Record the signatures and digests of accepted extracts and the names of rejected ones."""
        entries = self._progress.setdefault("extracts", {})
        for extract, digest in accepted.items():
            entries[extract.name] = {"signature": extract.signature, "digest": digest}
        rejected_names = set(self.refused_names).difference(
            extract.name for extract in accepted
        )
        self._progress["refused_extracts"] = sorted(
            rejected_names.union(e.name for e in refused)
        )

    @cached_property
    def _numbered_contents(self) -> set[tuple[int | None, int]]:
        entries = self._progress.get("extracts", {}).items()
        return {
            (Extract(name, e["signature"]).number, e["digest"]) for name, e in entries
        }

    def _entry(self, name: str) -> dict:
        return self._progress.get("extracts", {}).get(
            name, {"signature": None, "digest": None}
        )


def _compress_to_ranges(batch_ids: Collection[int]) -> list[int | list[int]]:
    """Compress consecutive IDs into ``[first, last]`` ranges, leaving isolated IDs as integers."""
    ranges: list[list[int]] = []
    for batch_id in sorted(batch_ids):
        if ranges and ranges[-1][1] == batch_id - 1:
            ranges[-1][1] = batch_id
        else:
            ranges.append([batch_id, batch_id])
    return [first if first == last else [first, last] for first, last in ranges]
