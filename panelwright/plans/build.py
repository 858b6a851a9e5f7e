"""The lazy plan of a panel job, from raw tables to complete cases.

``build_panel`` wires the operators together once; every stage is a lazy
DataFrame, so callers pick the stages they need and Catalyst prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from panelwright.operators import annotate
from panelwright.operators import lines as L
from panelwright.operators import panel as P
from panelwright.operators import resolve as R
from panelwright.sources.tables import Inputs


@dataclass(frozen=True)
class PanelPlan:
    inputs: Inputs

    @cached_property
    def raw(self) -> DataFrame:
        return L.raw_lines(self.inputs)

    @cached_property
    def typed_raw(self) -> DataFrame:
        return L.typed_with_raw(self.raw)

    @cached_property
    def annotated(self) -> DataFrame:
        raw = L.raw_lines(self.inputs, annotate.TEXT_FIELDS)
        return annotate.annotated_master(L.typed_with_raw(raw, annotate.TEXT_FIELDS))

    @cached_property
    def typed(self) -> DataFrame:
        return self.typed_raw.select(*L.TYPED_COLUMNS)

    @cached_property
    def valid_raw(self) -> DataFrame:
        return self.typed_raw.where(L.is_valid())

    @cached_property
    def valid(self) -> DataFrame:
        return self.valid_raw.select(*L.TYPED_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        return L.rejected_lines(self.typed_raw)

    @cached_property
    def allowed(self) -> DataFrame:
        return R.allowed_lines(self.valid_raw)

    @cached_property
    def resolved(self) -> DataFrame:
        return R.resolve_responses(self.valid_raw)

    @cached_property
    def fetch_series(self) -> DataFrame:
        return R.fetch_series(self.resolved)

    @cached_property
    def series_detail(self) -> DataFrame:
        return R.spec_series_detail(self.resolved)

    @cached_property
    def spec_series(self) -> DataFrame:
        return R.spec_series(self.series_detail)

    @cached_property
    def master_detail(self) -> DataFrame:
        return P.master_from_responses(self.fetch_series)

    @cached_property
    def master(self) -> DataFrame:
        return self.master_detail.select(*P.MASTER_COLUMNS)

    @cached_property
    def wide(self) -> DataFrame:
        return P.wide_panel(self.master)

    @cached_property
    def complete(self) -> DataFrame:
        return P.complete_cases(self.wide)


def build_panel(inputs: Inputs) -> PanelPlan:
    return PanelPlan(inputs)
