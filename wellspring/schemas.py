"""Fixed input and output schemas.

Readers bind columns by name and cast to these types, so a reordered or
wider source file reads the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

from wellspring.config import SOURCE_COLUMNS


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _struct(spec: str) -> T.StructType:
    """A schema from "name type, name type, ..." with the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SAMPLES = _struct(
    "SampleID string, PWSID string, Size string, FacilityID string, "
    "FacilityWaterType string, SamplePointID string, SamplePointName string, "
    "SampleEventCode string, CollectionDate string, Contaminant string, "
    "MethodID string, MRL double, Units string, AnalyticalResultsSign string, "
    "AnalyticalResultValue double, State string, ReportedAt timestamp"
)
SAMPLE_COLUMNS = tuple(SAMPLES.fieldNames())

ZIPS = _struct("PWSID string, ZIPCODE string")

SURVEY = _struct(
    "PWSID string, FacilityID string, SampleEventCode string, "
    "AdditionalDataElement string, Response string"
)

REGISTRY = _struct(
    "PWSID string, SUBMISSIONYEARQUARTER string, PWS_NAME string, "
    "PRIMACY_AGENCY_CODE string, PWS_TYPE_CODE string, PWS_ACTIVITY_CODE string, "
    "GW_SW_CODE string, POPULATION_SERVED_COUNT string, SERVICE_CONNECTIONS_COUNT string"
)

ANALYTES = _struct("Contaminant string, MethodID string, MRL double, Units string")

INPUTS = {
    "samples": SAMPLES,
    "zips": ZIPS,
    "survey": SURVEY,
    "registry": REGISTRY,
    "analytes": ANALYTES,
}

SUMMARY_COLUMNS = (
    "PWSID", "Contaminant", "MeanConcentration", "MaxConcentration", "MRL", "Units",
    "DetectionRate", "NumSamples", "NumDetections", "State",
)

SYSTEM_TABLE = _struct(
    "PWSID string, Contaminant string, MeanConcentration double, "
    "MaxConcentration double, MRL double, Units string, DetectionRate double, "
    "NumSamples bigint, NumDetections bigint, State string, Zip3 string, "
    "PriorPFAS string, KnownPFASSources string, "
    + ", ".join(f"{c} int" for c in SOURCE_COLUMNS)
    + ", HasPFASTreatment int"
)
SYSTEM_COLUMNS = tuple(SYSTEM_TABLE.fieldNames())

AREA_TABLE = _struct(
    "Zip3 string, Contaminant string, MeanConcentration double, "
    "MaxConcentration double, MRL double, Units string, DetectionRate double, "
    "NumSamples bigint, NumDetections bigint, NumSystems bigint, State string, "
    "PopulationServed double, ServiceConnections double, WaterSourceType string, "
    "PriorPFAS string, KnownPFASSources string, HasPFASTreatment int, "
    + ", ".join(f"{c} double" for c in SOURCE_COLUMNS)
)
AREA_COLUMNS = tuple(AREA_TABLE.fieldNames())
