"""The cleaning job as a chain of DataFrame operators.

samples -> impute and flag -> summary per (PWSID, Contaminant) -> one copy
per ZIP prefix -> state resolution -> exclusions -> survey features: the
system table.  System table -> registry weights -> population-weighted
rollup per (Zip3, Contaminant): the area table.

The only aggregation over raw results is the summary, and it runs before
any join, so every later step works on summarised rows.  Exclusions stay
after state resolution because excluded rows still vote in the state lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wellspring.config import EXCLUDED_CONTAMINANTS, EXCLUDED_TERRITORIES, FULL_COVERAGE, MIN_DETECTIONS
from wellspring.operators.areas import attach_registry, rollup_areas
from wellspring.operators.geography import (
    area_bridge,
    attach_areas,
    detections_by_contaminant,
    drop_rare_contaminants,
    drop_unresolved,
    exclude_contaminants,
    exclude_territories,
    require_coverage,
    resolve_states,
)
from wellspring.operators.samples import summarize_samples
from wellspring.operators.survey import attach_survey, survey_features
from wellspring.schemas import SYSTEM_COLUMNS


def located_summary(summary: DataFrame, zips: DataFrame) -> DataFrame:
    """Summary rows copied per ZIP prefix, states resolved, nothing excluded."""
    return resolve_states(attach_areas(summary, area_bridge(zips)))


def system_rows(located: DataFrame, survey: DataFrame, *,
                contaminants: Sequence[str] | None = EXCLUDED_CONTAMINANTS,
                min_detections: int | None = None,
                coverage: int | None = None,
                territories: Sequence[str] = EXCLUDED_TERRITORIES,
                require_state: bool = False,
                features: DataFrame | None = None) -> DataFrame:
    """System table rows from located rows.

    ``contaminants`` is the fixed exclusion list; ``min_detections`` replaces
    it with the detection-count rule.  ``coverage`` keeps only (PWSID, Zip3)
    pairs with that many contaminant rows, before the exclusions.
    ``require_state`` drops rows whose State is null.
    """
    rows = located
    if coverage is not None:
        rows = require_coverage(rows, coverage)
    if min_detections is not None:
        rows = drop_rare_contaminants(rows, detections_by_contaminant(located), min_detections)
    elif contaminants:
        rows = exclude_contaminants(rows, contaminants)
    rows = exclude_territories(rows, territories)
    if require_state:
        rows = drop_unresolved(rows)
    feats = survey_features(survey) if features is None else features
    return attach_survey(rows, feats).select(*SYSTEM_COLUMNS)


def system_table(samples: DataFrame, zips: DataFrame, survey: DataFrame, **options) -> DataFrame:
    """The system table: one row per (PWSID, Contaminant, Zip3); see ``system_rows`` for options."""
    return system_rows(located_summary(summarize_samples(samples), zips), survey, **options)


def area_table(system: DataFrame, registry: DataFrame) -> DataFrame:
    """The area table: one population-weighted row per (Zip3, Contaminant)."""
    return rollup_areas(attach_registry(system, registry))


def documented_system_rows(located: DataFrame, survey: DataFrame, n: int = FULL_COVERAGE,
                           min_detections: int = MIN_DETECTIONS) -> DataFrame:
    """System rows as the job's documentation describes them.

    Full-coverage (PWSID, Zip3) pairs only, the detection-count rule instead
    of the fixed list, and no unresolved states.
    """
    return system_rows(located, survey, coverage=n, min_detections=min_detections, require_state=True)
