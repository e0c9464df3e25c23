"""Survey answers turned into one row of features per water system.

All four features come from one scan and one aggregation: each question is
a condition inside the aggregate rather than a separate filtered pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.config import (
    ANSWER_RANKS,
    KNOWN_SOURCES_QUESTION,
    PRIOR_PFAS_QUESTION,
    SOURCE_CODES,
    SOURCE_COLUMNS,
    SOURCE_DETAIL_QUESTION,
    TREATMENT_QUESTION,
    UNTREATED_CODE,
)
from wellspring.functions.columns import response_rank
from wellspring.sources.tables import ORDER

FEATURE_FLAGS = (*SOURCE_COLUMNS, "HasPFASTreatment")


def best_response(question: str, ranks: Mapping[str, int] = ANSWER_RANKS, order: str = ORDER) -> F.Column:
    """Highest-ranked answer to ``question``; the earliest in input order wins a tie.

    Unknown and null answers rank below every known one, so they are
    returned as they are when nothing better exists.
    """
    is_q = F.col("AdditionalDataElement") == F.lit(question)
    key = F.struct((-response_rank("Response", ranks)).alias("r"), F.col(order).alias("o"))
    return F.min_by(F.col("Response"), F.when(is_q, key))


def source_flag(code: str) -> F.Column:
    """1 if any source-detail answer is exactly ``code``, else 0."""
    hit = (F.col("AdditionalDataElement") == F.lit(SOURCE_DETAIL_QUESTION)) & (F.col("Response") == F.lit(code))
    return F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def source_flags(codes: Sequence[tuple[str, str]] = SOURCE_CODES) -> list[F.Column]:
    """One 0/1 aggregate per source code, named by its flag column."""
    return [source_flag(code).alias(name) for code, name in codes]


def treatment_flag(untreated: str = UNTREATED_CODE) -> F.Column:
    """1 if any treatment answer is not the untreated code; a null answer counts as treated."""
    hit = (F.col("AdditionalDataElement") == F.lit(TREATMENT_QUESTION)) & ~F.col("Response").eqNullSafe(F.lit(untreated))
    return F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def survey_features(survey: DataFrame, order: str = ORDER,
                    codes: Sequence[tuple[str, str]] = SOURCE_CODES,
                    ranks: Mapping[str, int] = ANSWER_RANKS,
                    untreated: str = UNTREATED_CODE) -> DataFrame:
    """One row per surveyed PWSID: PriorPFAS, KnownPFASSources, 24 source flags, HasPFASTreatment."""
    return (
        survey.filter(F.col("PWSID").isNotNull())
        .groupBy("PWSID")
        .agg(
            best_response(PRIOR_PFAS_QUESTION, ranks, order).alias("PriorPFAS"),
            best_response(KNOWN_SOURCES_QUESTION, ranks, order).alias("KnownPFASSources"),
            *source_flags(codes),
            treatment_flag(untreated).alias("HasPFASTreatment"),
        )
    )


def fill_flags(df: DataFrame, cols: Sequence[str] = FEATURE_FLAGS) -> DataFrame:
    """Missing source and treatment flags become 0; answers stay null."""
    return df.fillna(0, subset=list(cols))


def attach_survey(df: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join survey features; a system absent from the survey gets null answers and 0 flags."""
    return fill_flags(df.join(features, "PWSID", "left"))
