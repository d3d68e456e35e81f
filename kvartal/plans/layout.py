"""Where each table of the pipeline lives under one warehouse root."""

from __future__ import annotations

import uuid
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self._p("raw", "listings")

    @property
    def silver(self) -> str:
        return self._p("silver", "listings")

    def silver_attempt(self) -> str:
        """A new folder for silver rows that haven't passed their gate."""
        return self._p("silver", "attempts", uuid.uuid4().hex)

    @property
    def history(self) -> str:
        return self._p("gold", "history_flats")

    @property
    def stage_rejects(self) -> str:
        return self._p("quarantine", "stage_rejects")

    @property
    def rejected_listings(self) -> str:
        return self._p("quarantine", "rejected_listings")

    def mart(self, name: str) -> str:
        return self._p("gold", name)

    @property
    def district_history(self) -> str:
        return self._p("gold", "dm_district_history")

    @property
    def datasets(self) -> str:
        return self._p("ml", "datasets")

    @property
    def models(self) -> str:
        return self._p("ml", "models")

    @property
    def metrics(self) -> str:
        return self._p("monitoring", "run_metrics")

    @property
    def day_reports(self) -> str:
        return self._p("monitoring", "day_reports")

    @property
    def failed_runs(self) -> str:
        return self._p("monitoring", "failed_runs")

    def run_folder(self) -> str:
        """A new folder for what a run writes before it is published."""
        return self._p("runs", uuid.uuid4().hex)

    @property
    def tables(self) -> str:
        return self._p("tables")
