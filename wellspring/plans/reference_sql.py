"""Reference SQL for the queries whose result plain SQL can state.

Each constant computes the same rows as the job of the same name, written
for DuckDB over views named after the input tables (``samples``, ``zips``,
``survey``, ``registry``, ``analytes``).  The tests run both and compare.
"Input order" is the scan position of a row, ``row_number() OVER ()`` over
a single-file table.  Queries that sample,
approximate, iterate or fit models have no entry.
"""

from __future__ import annotations

from wellspring.config import (
    EXCLUDED_CONTAMINANTS,
    EXCLUDED_TERRITORIES,
    SOURCE_CODES,
    SOURCE_COLUMNS,
)
from wellspring.schemas import AREA_COLUMNS, SAMPLE_COLUMNS


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


ND = "AnalyticalResultsSign IS NOT DISTINCT FROM '<'"
DIGITS = r"regexp_full_match({c}, '\p{{Nd}}+')"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
UGL = ("CASE Units WHEN 'µg/L' THEN 1.0 WHEN 'μg/L' THEN 1.0 WHEN 'ug/L' THEN 1.0 "
       "WHEN 'ng/L' THEN 1000.0 END")
COLLECTION_DAY = (
    "coalesce("
    "CASE WHEN regexp_full_match(CollectionDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(CollectionDate, '%m/%d/%Y') AS DATE) END, "
    "CASE WHEN regexp_full_match(CollectionDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(CollectionDate, '%Y-%m-%d') AS DATE) END)"
)
UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(ReportedAt) / 86400000000) AS INTEGER))"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


RESULTS = f"""results AS (
  SELECT *,
    CASE WHEN {ND} THEN MRL / sqrt(2.0) ELSE AnalyticalResultValue END AS v,
    CASE WHEN {ND} THEN 0 ELSE 1 END AS d
  FROM (SELECT *, row_number() OVER () AS _pos FROM samples)
  WHERE PWSID IS NOT NULL AND Contaminant IS NOT NULL
)"""

SUMMARY = f"""{RESULTS},
summary AS (
  SELECT PWSID, Contaminant,
    avg(v) AS MeanConcentration, max(v) AS MaxConcentration,
    first(MRL ORDER BY _pos) FILTER (WHERE MRL IS NOT NULL) AS MRL,
    first(Units ORDER BY _pos) FILTER (WHERE Units IS NOT NULL) AS Units,
    sum(d) / count(*) AS DetectionRate,
    CAST(count(*) AS BIGINT) AS NumSamples,
    CAST(sum(d) AS BIGINT) AS NumDetections,
    first(State ORDER BY _pos) FILTER (WHERE State IS NOT NULL) AS State
  FROM results GROUP BY PWSID, Contaminant
)"""

BRIDGE = """bridge AS (
  SELECT DISTINCT PWSID, substring(ZIPCODE, 1, 3) AS Zip3
  FROM zips WHERE PWSID IS NOT NULL AND ZIPCODE IS NOT NULL
)"""

LOCATED = f"""{SUMMARY},
{BRIDGE},
located0 AS (SELECT s.*, b.Zip3 FROM summary s JOIN bridge b ON s.PWSID = b.PWSID),
lookup AS (
  SELECT Zip3, min(State) AS AreaState FROM located0
  WHERE State IS NOT NULL AND NOT {DIGITS.format(c='State')}
  GROUP BY Zip3
),
located AS (
  SELECT l.PWSID, l.Contaminant, l.MeanConcentration, l.MaxConcentration, l.MRL, l.Units,
    l.DetectionRate, l.NumSamples, l.NumDetections,
    CASE WHEN {DIGITS.format(c='l.State')} THEN k.AreaState ELSE l.State END AS State,
    l.Zip3
  FROM located0 l LEFT JOIN lookup k ON l.Zip3 = k.Zip3
)"""


def _best(question: str, alias: str) -> str:
    rank = "CASE Response WHEN 'Yes' THEN 2 WHEN 'DK' THEN 1 WHEN 'No' THEN 0 ELSE -1 END"
    return (f"first(Response ORDER BY {rank} DESC, _pos) "
            f"FILTER (WHERE AdditionalDataElement = '{question}') AS {alias}")


FEATURES = """survey_rows AS (SELECT *, row_number() OVER () AS _pos FROM survey),
features AS (
  SELECT PWSID,
    {prior},
    {known},
    {flags},
    max(CASE WHEN AdditionalDataElement = 'PFASTreatment' AND Response IS DISTINCT FROM 'NMT'
             THEN 1 ELSE 0 END) AS HasPFASTreatment
  FROM survey_rows WHERE PWSID IS NOT NULL GROUP BY PWSID
)""".format(
    prior=_best("PFASOccurrence", "PriorPFAS"),
    known=_best("PotentialPFASSources", "KnownPFASSources"),
    flags=",\n    ".join(
        f"max(CASE WHEN AdditionalDataElement = 'PotentialPFASSourcesDetail' AND Response = '{code}' "
        f"THEN 1 ELSE 0 END) AS {name}"
        for code, name in SOURCE_CODES
    ),
)

FEATURE_COLUMNS = ("f.PriorPFAS, f.KnownPFASSources, "
                   + ", ".join(f"coalesce(f.{c}, 0) AS {c}" for c in SOURCE_COLUMNS)
                   + ", coalesce(f.HasPFASTreatment, 0) AS HasPFASTreatment")

EXCLUDED = f"Contaminant NOT IN ({_quoted(EXCLUDED_CONTAMINANTS)})"
TERRITORY_KEPT = f"(State IS NULL OR State NOT IN ({_quoted(EXCLUDED_TERRITORIES)}))"


def _system(filtered: str) -> str:
    return f"""system AS (
  SELECT l.*, {FEATURE_COLUMNS}
  FROM ({filtered}) l LEFT JOIN features f ON l.PWSID = f.PWSID
)"""


SYSTEM = f"""{LOCATED},
{FEATURES},
{_system(f"SELECT * FROM located WHERE {EXCLUDED} AND {TERRITORY_KEPT}")}"""

WEIGHTS = f"""weights AS (
  SELECT PWSID,
    {_number('POPULATION_SERVED_COUNT')} AS PopulationServed,
    GW_SW_CODE AS WaterSourceType,
    {_number('SERVICE_CONNECTIONS_COUNT')} AS ServiceConnections
  FROM registry
)"""


def _wmean(c: str) -> str:
    return (f"CASE WHEN count({c}) = count(*) THEN CASE WHEN min({c}) = max({c}) THEN min({c}) "
            f"ELSE sum({c} * PopulationServed) / sum(PopulationServed) END END AS {c}")


def _rollup(c: str) -> str:
    return (f"CASE WHEN bool_or({c} = 'Yes') THEN 'Yes' WHEN bool_or({c} = 'DK') THEN 'DK' "
            f"WHEN count({c}) > 0 THEN 'No' END AS {c}")


def _mode_cte(name: str, c: str) -> str:
    return f"""{name} AS (
  SELECT Zip3, Contaminant, {c} FROM (
    SELECT Zip3, Contaminant, {c},
      row_number() OVER (PARTITION BY Zip3, Contaminant ORDER BY count(*) DESC, {c}) AS rn
    FROM weighted WHERE {c} IS NOT NULL GROUP BY Zip3, Contaminant, {c}
  ) WHERE rn = 1
)"""


def _area(system_cte: str) -> str:
    cols = ", ".join(
        {"State": "ms.State", "WaterSourceType": "mw.WaterSourceType"}.get(c, f"a.{c}") for c in AREA_COLUMNS
    )
    return f"""{system_cte},
{WEIGHTS},
weighted AS (
  SELECT s.*, w.PopulationServed, w.WaterSourceType, w.ServiceConnections
  FROM system s JOIN weights w ON s.PWSID = w.PWSID WHERE w.PopulationServed > 0
),
{_mode_cte('mode_state', 'State')},
{_mode_cte('mode_source', 'WaterSourceType')},
rolled AS (
  SELECT Zip3, Contaminant,
    {_wmean('MeanConcentration')},
    {_wmean('MaxConcentration')},
    first(MRL ORDER BY PWSID) AS MRL,
    first(Units ORDER BY PWSID) AS Units,
    {_wmean('DetectionRate')},
    CAST(coalesce(sum(NumSamples), 0) AS BIGINT) AS NumSamples,
    CAST(coalesce(sum(NumDetections), 0) AS BIGINT) AS NumDetections,
    CAST(count(DISTINCT PWSID) AS BIGINT) AS NumSystems,
    sum(PopulationServed) AS PopulationServed,
    CAST(coalesce(sum(ServiceConnections), 0) AS DOUBLE) AS ServiceConnections,
    {_rollup('PriorPFAS')},
    {_rollup('KnownPFASSources')},
    max(HasPFASTreatment) AS HasPFASTreatment,
    {", ".join(_wmean(c) for c in SOURCE_COLUMNS)}
  FROM weighted GROUP BY Zip3, Contaminant
),
area AS (
  SELECT {cols}
  FROM rolled a
  LEFT JOIN mode_state ms ON a.Zip3 = ms.Zip3 AND a.Contaminant = ms.Contaminant
  LEFT JOIN mode_source mw ON a.Zip3 = mw.Zip3 AND a.Contaminant = mw.Contaminant
)"""


AREA = _area(SYSTEM)

TOTALS = """totals AS (
  SELECT Contaminant, CAST(sum(NumDetections) AS BIGINT) AS NumDetections FROM located GROUP BY Contaminant
)"""

COVERAGE = """coverage AS (
  SELECT PWSID, Zip3, CAST(count(*) AS BIGINT) AS NumContaminants FROM located GROUP BY PWSID, Zip3
)"""

DOCUMENTED_SYSTEM = f"""{LOCATED},
{FEATURES},
{TOTALS},
{COVERAGE},
{_system(
    "SELECT l.* FROM located l JOIN coverage c ON l.PWSID = c.PWSID AND l.Zip3 = c.Zip3 "
    "WHERE c.NumContaminants = 29 "
    "AND l.Contaminant IN (SELECT Contaminant FROM totals WHERE NumDetections >= 1000) "
    "AND " + TERRITORY_KEPT + " AND State IS NOT NULL"
)}"""

REGISTRY_LATEST = """registry_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY PWSID ORDER BY SUBMISSIONYEARQUARTER DESC) AS rn FROM registry
  ) WHERE rn = 1
)"""

POPULATION = f"""{REGISTRY_LATEST},
population AS (
  SELECT PWSID, CASE WHEN {_number('POPULATION_SERVED_COUNT')} > 0
                     THEN {_number('POPULATION_SERVED_COUNT')} ELSE 0.0 END AS Population
  FROM registry_latest
)"""

HARMONIZED = f"""{RESULTS},
harmonized AS (
  SELECT *, MRL / ({UGL}) AS MRLugL, AnalyticalResultValue / ({UGL}) AS ValueUgL,
    CASE WHEN {ND} THEN MRL / ({UGL}) / sqrt(2.0) ELSE AnalyticalResultValue / ({UGL}) END AS ImputedUgL
  FROM results WHERE Units IN ('µg/L', 'μg/L', 'ug/L', 'ng/L')
)"""

DETECTED_VALUES = f"""{HARMONIZED},
detected AS (SELECT * FROM harmonized WHERE d = 1 AND ValueUgL IS NOT NULL)"""

DATED = f"""dated AS (
  SELECT *, {COLLECTION_DAY} AS CollectionDay FROM samples
),
lagged AS (
  SELECT *, CAST({UTC_DAY} - CollectionDay AS INTEGER) AS LagDays FROM dated WHERE CollectionDay IS NOT NULL
)"""

HARMONIZED_SUMMARY = f"""{HARMONIZED},
hsummary AS (
  SELECT PWSID, Contaminant, avg(ImputedUgL) AS MeanConcentration, max(ImputedUgL) AS MaxConcentration,
    CAST(count(*) AS BIGINT) AS NumSamples, CAST(sum(d) AS BIGINT) AS NumDetections,
    sum(d) / count(*) AS DetectionRate
  FROM harmonized GROUP BY PWSID, Contaminant
)"""

ALL_SAMPLE_COLUMNS = ", ".join(SAMPLE_COLUMNS)


def _rates(keys: str, source: str = "results") -> str:
    return (f"SELECT {keys}, CAST(count(*) AS BIGINT) AS NumResults, CAST(sum(d) AS BIGINT) AS NumDetections, "
            f"sum(d) / count(*) AS DetectionRate FROM {source} GROUP BY {keys}")


def _null_counts() -> str:
    parts = [f"SELECT '{c}' AS ColumnName, CAST(count(*) - count({c}) AS BIGINT) AS NullCount FROM area"
             for c in AREA_COLUMNS]
    return f"WITH {AREA}\nSELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE NullCount > 0"


def _source_association() -> str:
    parts = []
    for code, name in SOURCE_CODES:
        parts.append(
            f"SELECT '{code}' AS SourceCode, Contaminant, "
            f"CAST(sum(CASE WHEN {name} = 1 THEN 1 ELSE 0 END) AS BIGINT) AS WithSource, "
            f"CAST(sum(CASE WHEN {name} = 1 AND Detecting = 1 THEN 1 ELSE 0 END) AS BIGINT) AS WithSourceDetecting, "
            f"CAST(sum(CASE WHEN {name} = 0 THEN 1 ELSE 0 END) AS BIGINT) AS WithoutSource, "
            f"CAST(sum(CASE WHEN {name} = 0 AND Detecting = 1 THEN 1 ELSE 0 END) AS BIGINT) AS WithoutSourceDetecting "
            f"FROM per_system GROUP BY Contaminant"
        )
    return f"""WITH {RESULTS},
{FEATURES},
per_system AS (
  SELECT r.Contaminant, r.PWSID, max(r.d) AS Detecting, {", ".join(f"any_value(f.{c}) AS {c}" for c in SOURCE_COLUMNS)}
  FROM results r JOIN features f ON r.PWSID = f.PWSID GROUP BY r.Contaminant, r.PWSID
),
counts AS ({" UNION ALL ".join(parts)})
SELECT *,
  CASE WHEN WithSource = 0 OR WithoutSource = 0 OR WithoutSourceDetecting = 0 THEN NULL
       ELSE (WithSourceDetecting / WithSource) / (WithoutSourceDetecting / WithoutSource) END AS Lift
FROM counts"""


SAMPLE_SUMMARY = f"WITH {SUMMARY}\nSELECT * FROM summary"

IMPUTE_NON_DETECTS = f"""SELECT SampleID, PWSID, Contaminant, MRL, Units, AnalyticalResultsSign,
  CASE WHEN {ND} THEN MRL / sqrt(2.0) ELSE AnalyticalResultValue END AS Value,
  CASE WHEN {ND} THEN 0 ELSE 1 END AS Detected
FROM samples"""

AREA_BRIDGE = f"WITH {BRIDGE}\nSELECT * FROM bridge"

AREA_STATE_LOOKUP = f"WITH {LOCATED}\nSELECT Zip3, AreaState AS State FROM lookup"

LOCATED_SUMMARY = f"WITH {LOCATED}\nSELECT * FROM located"

SURVEY_FEATURES = f"WITH {FEATURES}\nSELECT * FROM features"

REGISTRY_WEIGHTS = f"WITH {WEIGHTS}\nSELECT * FROM weights"

DETECTIONS_BY_CONTAMINANT = f"""WITH {LOCATED},
{TOTALS}
SELECT Contaminant, NumDetections, CAST(rank() OVER (ORDER BY NumDetections DESC) AS INTEGER) AS Rank FROM totals"""

CONTAMINANT_COVERAGE = f"""WITH {LOCATED},
{COVERAGE}
SELECT PWSID, Zip3, NumContaminants, CASE WHEN NumContaminants = 29 THEN 1 ELSE 0 END AS Complete FROM coverage"""

SYSTEM_TABLE = f"WITH {SYSTEM}\nSELECT * FROM system"

RARE_CONTAMINANT_FILTER = f"""WITH {LOCATED},
{FEATURES},
{TOTALS},
{_system("SELECT * FROM located WHERE Contaminant IN (SELECT Contaminant FROM totals WHERE NumDetections >= 1000) AND " + TERRITORY_KEPT)}
SELECT * FROM system"""

FULL_COVERAGE_SYSTEMS = f"""WITH {LOCATED},
{FEATURES},
{COVERAGE},
{_system(
    "SELECT l.* FROM located l JOIN coverage c ON l.PWSID = c.PWSID AND l.Zip3 = c.Zip3 "
    "WHERE c.NumContaminants = 29 AND " + EXCLUDED + " AND " + TERRITORY_KEPT
)}
SELECT * FROM system"""

DROP_UNRESOLVED_STATES = f"WITH {SYSTEM}\nSELECT * FROM system WHERE State IS NOT NULL"

AREA_TABLE = f"WITH {AREA}\nSELECT * FROM area"

AREA_TABLE_PREVIEW = f"WITH {AREA}\nSELECT * FROM area ORDER BY Zip3, Contaminant LIMIT 50"

DOCUMENTED_AREA_TABLE = f"WITH {_area(DOCUMENTED_SYSTEM)}\nSELECT * FROM area"

AREA_NULL_COUNTS = _null_counts()

AREA_CARDINALITY = f"""WITH {AREA}
SELECT CAST(count(*) AS BIGINT) AS NumRows, CAST({len(AREA_COLUMNS)} AS INTEGER) AS NumColumns,
  CAST(count(DISTINCT Zip3) AS BIGINT) AS DistinctZip3,
  CAST(count(DISTINCT Contaminant) AS BIGINT) AS DistinctContaminants
FROM area"""

AREA_POPULATION_SUMMARY = f"""WITH {AREA}
SELECT CAST(count(PopulationServed) AS BIGINT) AS Count, avg(PopulationServed) AS Mean,
  stddev_samp(PopulationServed) AS StdDev, min(PopulationServed) AS Min,
  quantile_cont(PopulationServed, 0.25) AS Q1, quantile_cont(PopulationServed, 0.5) AS Median,
  quantile_cont(PopulationServed, 0.75) AS Q3, max(PopulationServed) AS Max
FROM area"""

WEIGHTED_AREA_CONCENTRATION = f"""WITH {LOCATED},
{WEIGHTS}
SELECT l.Zip3, l.Contaminant,
  CASE WHEN count(l.MeanConcentration) = count(*) THEN
    CASE WHEN min(l.MeanConcentration) = max(l.MeanConcentration) THEN min(l.MeanConcentration)
         ELSE sum(l.MeanConcentration * w.PopulationServed) / sum(w.PopulationServed) END END AS MeanConcentration,
  sum(w.PopulationServed) AS PopulationServed,
  CAST(count(DISTINCT l.PWSID) AS BIGINT) AS NumSystems
FROM located l JOIN weights w ON l.PWSID = w.PWSID
WHERE w.PopulationServed > 0
GROUP BY l.Zip3, l.Contaminant"""

DUPLICATE_RESULTS = f"""SELECT SampleID, Contaminant, ReportedAt, CAST(count(*) AS BIGINT) AS Copies
FROM samples GROUP BY {ALL_SAMPLE_COLUMNS} HAVING count(*) >= 2"""

CORRECTION_HISTORY = f"""WITH versions AS (SELECT DISTINCT {ALL_SAMPLE_COLUMNS} FROM samples WHERE Contaminant IS NOT NULL)
SELECT SampleID, Contaminant, CAST(count(*) AS BIGINT) AS NumVersions,
  min(ReportedAt) AS FirstReportedAt, max(ReportedAt) AS LastReportedAt,
  CASE WHEN count(DISTINCT AnalyticalResultsSign) + max(CASE WHEN AnalyticalResultsSign IS NULL THEN 1 ELSE 0 END) > 1
       THEN 1 ELSE 0 END AS SignChanged
FROM versions GROUP BY SampleID, Contaminant HAVING count(*) >= 2"""

UNLOCATED_SYSTEMS = f"""WITH {BRIDGE}
SELECT PWSID, CAST(count(*) AS BIGINT) AS NumResults FROM samples
WHERE PWSID IS NOT NULL AND PWSID NOT IN (SELECT PWSID FROM bridge)
GROUP BY PWSID"""

UNWEIGHTED_SYSTEMS = f"""WITH {WEIGHTS},
reg AS (SELECT PWSID, max(CASE WHEN PopulationServed > 0 THEN 1 ELSE 0 END) AS weighted FROM weights GROUP BY PWSID),
res AS (SELECT PWSID, CAST(count(*) AS BIGINT) AS NumResults FROM samples WHERE PWSID IS NOT NULL GROUP BY PWSID)
SELECT res.PWSID, CASE WHEN reg.PWSID IS NULL THEN 'not_registered' ELSE 'no_population' END AS Reason, NumResults
FROM res LEFT JOIN reg ON res.PWSID = reg.PWSID
WHERE reg.PWSID IS NULL OR reg.weighted = 0"""

ZIP_CODE_VALIDATION = r"""SELECT PWSID, ZIPCODE,
  CASE WHEN ZIPCODE IS NULL THEN 'null'
       WHEN regexp_matches(ZIPCODE, '\s') THEN 'whitespace'
       WHEN regexp_full_match(ZIPCODE, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_four'
       WHEN regexp_full_match(ZIPCODE, '[0-9]{1,4}') THEN 'short'
       ELSE 'other' END AS Reason
FROM zips WHERE ZIPCODE IS NULL OR NOT regexp_full_match(ZIPCODE, '[0-9]{5}')"""

SURVEY_VOCABULARY_CHECK = f"""SELECT AdditionalDataElement, Response, CAST(count(*) AS BIGINT) AS NumRows
FROM survey
WHERE (AdditionalDataElement IN ('PFASOccurrence', 'PotentialPFASSources')
       AND (Response IS NULL OR Response NOT IN ('Yes', 'DK', 'No')))
   OR (AdditionalDataElement = 'PotentialPFASSourcesDetail'
       AND (Response IS NULL OR Response NOT IN ({_quoted(c for c, _ in SOURCE_CODES)})))
GROUP BY AdditionalDataElement, Response"""

REGISTRY_DUPLICATES = """SELECT PWSID, CAST(count(*) AS BIGINT) AS NumRows,
  max(SUBMISSIONYEARQUARTER) AS LatestQuarter, min(SUBMISSIONYEARQUARTER) AS EarliestQuarter
FROM registry GROUP BY PWSID HAVING count(*) >= 2"""

MIXED_UNITS_CHECK = """SELECT PWSID, Contaminant, CAST(count(DISTINCT Units) AS BIGINT) AS NumUnits,
  list_sort(list(DISTINCT Units) FILTER (WHERE Units IS NOT NULL)) AS UnitsSeen
FROM samples WHERE PWSID IS NOT NULL AND Contaminant IS NOT NULL
GROUP BY PWSID, Contaminant HAVING count(DISTINCT Units) >= 2"""

MRL_MISMATCH = f"""SELECT * FROM (
  SELECT s.SampleID, s.PWSID, s.Contaminant, s.MRL, s.Units,
    s.MRL / (CASE s.Units WHEN 'µg/L' THEN 1.0 WHEN 'μg/L' THEN 1.0 WHEN 'ug/L' THEN 1.0
                         WHEN 'ng/L' THEN 1000.0 END) AS MRLugL,
    a.MRL AS PublishedMRL
  FROM samples s JOIN analytes a ON s.Contaminant = a.Contaminant
) WHERE MRLugL IS NULL OR abs(MRLugL - PublishedMRL) > 1e-9 * abs(PublishedMRL)"""

LATE_RESULTS = f"""WITH {DATED}
SELECT SampleID, PWSID, Contaminant, CollectionDay, ReportedAt, LagDays FROM lagged WHERE LagDays > 150"""

SAMPLE_QUARANTINE = f"""WITH checked AS (
  SELECT s.*, a.Contaminant AS known, {COLLECTION_DAY} AS day,
    row_number() OVER (PARTITION BY {", ".join("s." + c for c in SAMPLE_COLUMNS)}) AS copy
  FROM samples s LEFT JOIN (SELECT DISTINCT Contaminant FROM analytes) a ON s.Contaminant = a.Contaminant
)
SELECT SampleID, PWSID, Contaminant, ReportedAt,
  CASE WHEN PWSID IS NULL THEN 'missing_pwsid'
       WHEN known IS NULL THEN 'unknown_contaminant'
       WHEN AnalyticalResultsSign IS NULL OR AnalyticalResultsSign NOT IN ('<', '=') THEN 'bad_sign'
       WHEN MRL IS NULL THEN 'missing_mrl'
       WHEN Units IS NULL OR Units NOT IN ('µg/L', 'μg/L', 'ug/L', 'ng/L') THEN 'bad_units'
       WHEN AnalyticalResultsSign = '=' AND AnalyticalResultValue IS NULL THEN 'missing_value'
       WHEN day IS NULL THEN 'bad_date'
       WHEN copy > 1 THEN 'repeat' END AS Reason
FROM checked"""

POPULATION_EXPOSED = f"""WITH {RESULTS},
{POPULATION},
per_system AS (SELECT Contaminant, PWSID, max(d) AS Detecting FROM results GROUP BY Contaminant, PWSID)
SELECT p.Contaminant, CAST(count(*) AS BIGINT) AS NumSystems, CAST(sum(Detecting) AS BIGINT) AS NumDetectingSystems,
  sum(CASE WHEN Detecting = 1 THEN coalesce(pop.Population, 0.0) ELSE 0.0 END) AS PopulationDetecting
FROM per_system p LEFT JOIN population pop ON p.PWSID = pop.PWSID
GROUP BY p.Contaminant"""

STATE_CONTAMINANT_SUMMARY = f"""WITH {SYSTEM},
{POPULATION},
per_system AS (
  SELECT State, Contaminant, PWSID, max(CASE WHEN NumDetections > 0 THEN 1 ELSE 0 END) AS Detecting
  FROM system GROUP BY State, Contaminant, PWSID
)
SELECT p.State, p.Contaminant, CAST(count(*) AS BIGINT) AS NumSystems,
  CAST(sum(Detecting) AS BIGINT) AS NumDetectingSystems,
  sum(CASE WHEN Detecting = 1 THEN coalesce(pop.Population, 0.0) ELSE 0.0 END) AS PopulationDetecting
FROM per_system p LEFT JOIN population pop ON p.PWSID = pop.PWSID
GROUP BY p.State, p.Contaminant"""

TOP_SYSTEMS_BY_CONCENTRATION = f"""WITH {DETECTED_VALUES},
per_system AS (SELECT Contaminant, PWSID, max(ValueUgL) AS MaxValue FROM detected GROUP BY Contaminant, PWSID),
ranked AS (
  SELECT Contaminant, CAST(row_number() OVER (PARTITION BY Contaminant ORDER BY MaxValue DESC, PWSID) AS INTEGER) AS Rank,
    PWSID, MaxValue FROM per_system
)
SELECT * FROM ranked WHERE Rank <= 10"""

CONCENTRATION_QUANTILES = f"""WITH {DETECTED_VALUES}
SELECT Contaminant, CAST(count(*) AS BIGINT) AS NumValues,
  quantile_cont(ValueUgL, 0.5) AS P50, quantile_cont(ValueUgL, 0.9) AS P90,
  quantile_cont(ValueUgL, 0.95) AS P95, quantile_cont(ValueUgL, 0.99) AS P99, max(ValueUgL) AS MaxValue
FROM detected GROUP BY Contaminant"""

DETECTION_RATE_BY_SYSTEM_TYPE = f"WITH {RESULTS}\n{_rates('Size, FacilityWaterType, Contaminant')}"

DETECTIONS_BY_SAMPLE_EVENT = f"WITH {RESULTS}\n{_rates('SampleEventCode, Contaminant')}"

SOURCE_TYPE_ASSOCIATION = _source_association()

UNIT_HARMONIZED_SUMMARY = f"WITH {HARMONIZED_SUMMARY}\nSELECT * FROM hsummary"

TREATMENT_COMPARISON = f"""WITH {HARMONIZED_SUMMARY},
{FEATURES}
SELECT h.Contaminant, coalesce(f.HasPFASTreatment, 0) AS HasPFASTreatment, CAST(count(*) AS BIGINT) AS NumSystems,
  avg(h.MeanConcentration) AS MeanOfMeans,
  avg(CASE WHEN h.NumDetections > 0 THEN 1.0 ELSE 0.0 END) AS DetectingShare
FROM hsummary h LEFT JOIN features f ON h.PWSID = f.PWSID
GROUP BY h.Contaminant, coalesce(f.HasPFASTreatment, 0)"""

CONTAMINANT_COOCCURRENCE = f"""WITH {RESULTS},
hits AS (SELECT DISTINCT SampleID, Contaminant FROM results WHERE d = 1)
SELECT a.Contaminant AS ContaminantA, b.Contaminant AS ContaminantB, CAST(count(*) AS BIGINT) AS NumSamples
FROM hits a JOIN hits b ON a.SampleID = b.SampleID AND a.Contaminant < b.Contaminant
GROUP BY a.Contaminant, b.Contaminant"""

MONTHLY_DETECTION_TREND = f"""WITH {RESULTS},
dated AS (SELECT *, date_trunc('month', {COLLECTION_DAY}) AS Month FROM results)
SELECT CAST(Month AS DATE) AS Month, Contaminant, CAST(count(*) AS BIGINT) AS NumResults,
  CAST(sum(d) AS BIGINT) AS NumDetections, sum(d) / count(*) AS DetectionRate
FROM dated WHERE Month IS NOT NULL GROUP BY Month, Contaminant"""

REPORTING_LATENCY = f"""WITH {DATED}
SELECT CAST(date_trunc('month', {UTC_DAY}) AS DATE) AS ReportMonth, CAST(count(*) AS BIGINT) AS NumResults,
  quantile_cont(LagDays, 0.5) AS MedianLagDays, CAST(max(LagDays) AS INTEGER) AS MaxLagDays,
  CAST(sum(CASE WHEN LagDays > 150 THEN 1 ELSE 0 END) AS BIGINT) AS NumLate
FROM lagged GROUP BY 1"""

FIRST_DETECTION = f"""WITH {RESULTS}
SELECT PWSID, Contaminant, min({COLLECTION_DAY}) AS FirstDetectionDay, min(ReportedAt) AS FirstReportedAt
FROM results WHERE d = 1 GROUP BY PWSID, Contaminant HAVING min({COLLECTION_DAY}) IS NOT NULL"""

REPEAT_DETECTIONS = f"""WITH {RESULTS}
SELECT PWSID, Contaminant, CAST(count(DISTINCT SampleEventCode) AS BIGINT) AS NumEvents,
  list_sort(list(DISTINCT SampleEventCode)) AS Events
FROM results WHERE d = 1 AND SampleEventCode IS NOT NULL
GROUP BY PWSID, Contaminant HAVING count(DISTINCT SampleEventCode) >= 2"""

ZIP3_RANK_WITHIN_STATE = f"""WITH {AREA}
SELECT State, Contaminant, Zip3, MeanConcentration,
  CAST(rank() OVER (PARTITION BY State, Contaminant ORDER BY MeanConcentration DESC) AS INTEGER) AS Rank
FROM area WHERE State IS NOT NULL AND MeanConcentration IS NOT NULL"""

SYSTEM_PROFILE = f"""WITH {BRIDGE},
{FEATURES},
{REGISTRY_LATEST},
res AS (
  SELECT PWSID, CAST(count(*) AS BIGINT) AS NumResults,
    CAST(count(DISTINCT CASE WHEN NOT ({ND}) THEN Contaminant END) AS BIGINT) AS NumContaminantsDetected
  FROM samples WHERE PWSID IS NOT NULL GROUP BY PWSID
),
reach AS (SELECT PWSID, CAST(count(*) AS BIGINT) AS NumZip3 FROM bridge GROUP BY PWSID)
SELECT res.PWSID, r.PWS_NAME, {_number('r.POPULATION_SERVED_COUNT')} AS PopulationServed,
  r.GW_SW_CODE AS WaterSourceType, coalesce(reach.NumZip3, 0) AS NumZip3, res.NumResults,
  res.NumContaminantsDetected, f.PriorPFAS, coalesce(f.HasPFASTreatment, 0) AS HasPFASTreatment
FROM res
LEFT JOIN registry_latest r ON res.PWSID = r.PWSID
LEFT JOIN reach ON res.PWSID = reach.PWSID
LEFT JOIN features f ON res.PWSID = f.PWSID"""

SAMPLE_POINT_SUMMARY = f"""WITH {RESULTS}
SELECT PWSID, FacilityID, SamplePointID, Contaminant, avg(v) AS MeanConcentration, max(v) AS MaxConcentration,
  CAST(count(*) AS BIGINT) AS NumSamples, CAST(sum(d) AS BIGINT) AS NumDetections, sum(d) / count(*) AS DetectionRate
FROM results GROUP BY PWSID, FacilityID, SamplePointID, Contaminant"""

TOTAL_PFAS_PER_SAMPLE = f"""WITH distinct_samples AS (SELECT DISTINCT {ALL_SAMPLE_COLUMNS} FROM samples),
results AS (
  SELECT *, CASE WHEN {ND} THEN 0 ELSE 1 END AS d FROM distinct_samples
  WHERE PWSID IS NOT NULL AND Contaminant IS NOT NULL
),
harmonized AS (
  SELECT *, AnalyticalResultValue / ({UGL}) AS ValueUgL FROM results
  WHERE Units IN ('µg/L', 'μg/L', 'ug/L', 'ng/L')
),
per_contaminant AS (
  SELECT SampleID, Contaminant, min(PWSID) AS PWSID, max(CASE WHEN d = 1 THEN ValueUgL END) AS top
  FROM harmonized GROUP BY SampleID, Contaminant
)
SELECT SampleID, min(PWSID) AS PWSID, CAST(count(top) AS BIGINT) AS NumDetected,
  coalesce(sum(top), 0.0) AS TotalPFAS
FROM per_contaminant GROUP BY SampleID"""

THRESHOLD_EXCEEDANCES = f"""WITH {HARMONIZED},
limits AS (SELECT * FROM (VALUES ('PFOA', 0.004), ('PFOS', 0.004)) AS t(Contaminant, Threshold))
SELECT h.SampleID, h.PWSID, h.Contaminant, h.ValueUgL, CAST(l.Threshold AS DOUBLE) AS Threshold, h.ReportedAt
FROM harmonized h JOIN limits l ON h.Contaminant = l.Contaminant
WHERE h.d = 1 AND h.ValueUgL > l.Threshold"""

SYSTEMS_ABOVE_LIMITS = f"""WITH {HARMONIZED},
hsummary AS (
  SELECT PWSID, Contaminant, avg(CASE WHEN d = 1 THEN ValueUgL ELSE 0.0 END) AS MeanConcentration
  FROM harmonized GROUP BY PWSID, Contaminant
),
{POPULATION},
limits AS (SELECT * FROM (VALUES ('PFOA', 0.004), ('PFOS', 0.004), ('PFHxS', 0.01), ('PFNA', 0.01),
                                 ('HFPO-DA', 0.01)) AS t(Contaminant, LimitUgL))
SELECT h.Contaminant, CAST(max(l.LimitUgL) AS DOUBLE) AS LimitUgL, CAST(count(*) AS BIGINT) AS NumSystems,
  CAST(sum(CASE WHEN h.MeanConcentration > l.LimitUgL THEN 1 ELSE 0 END) AS BIGINT) AS NumAbove,
  sum(CASE WHEN h.MeanConcentration > l.LimitUgL THEN coalesce(p.Population, 0.0) ELSE 0.0 END) AS PopulationAbove,
  sum(coalesce(p.Population, 0.0)) AS PopulationServed
FROM hsummary h JOIN limits l ON h.Contaminant = l.Contaminant LEFT JOIN population p ON h.PWSID = p.PWSID
GROUP BY h.Contaminant"""

HAZARD_INDEX = f"""WITH {HARMONIZED},
levels AS (SELECT * FROM (VALUES ('HFPO-DA', 0.01), ('PFBS', 2.0), ('PFNA', 0.01), ('PFHxS', 0.01))
           AS t(Contaminant, Level)),
per AS (
  SELECT h.PWSID, h.Contaminant,
    avg(CASE WHEN h.d = 1 THEN h.ValueUgL ELSE 0.0 END) / max(l.Level) AS ratio
  FROM harmonized h JOIN levels l ON h.Contaminant = l.Contaminant
  GROUP BY h.PWSID, h.Contaminant
)
SELECT PWSID, CAST(count(*) AS BIGINT) AS NumComponents,
  max(CASE WHEN Contaminant = 'HFPO-DA' THEN ratio END) AS Ratio_HFPODA,
  max(CASE WHEN Contaminant = 'PFBS' THEN ratio END) AS Ratio_PFBS,
  max(CASE WHEN Contaminant = 'PFNA' THEN ratio END) AS Ratio_PFNA,
  max(CASE WHEN Contaminant = 'PFHxS' THEN ratio END) AS Ratio_PFHxS,
  sum(ratio) AS HazardIndex,
  coalesce(CAST(sum(ratio) > 1 AS INTEGER), 0) AS Exceeds
FROM per GROUP BY PWSID"""

KAPLAN_MEIER_MEAN = f"""WITH {HARMONIZED},
obs AS (
  SELECT Contaminant, ValueUgL AS x, 1 AS observed FROM harmonized WHERE d = 1 AND ValueUgL > 0
  UNION ALL
  SELECT Contaminant, MRLugL AS x, 0 AS observed FROM harmonized WHERE d = 0 AND MRLugL > 0
),
comp AS (SELECT Contaminant, x, CAST(sum(observed) AS DOUBLE) AS d, CAST(count(*) AS DOUBLE) AS m
         FROM obs GROUP BY Contaminant, x),
risk AS (SELECT *, sum(m) OVER (PARTITION BY Contaminant ORDER BY x ROWS UNBOUNDED PRECEDING) AS risk FROM comp),
fac AS (SELECT *, CASE WHEN d > 0 THEN 1 - d / risk END AS factor FROM risk),
logs AS (SELECT *, CASE WHEN factor > 0 THEN ln(factor) ELSE 0 END AS logf,
                CASE WHEN factor = 0 THEN 1 ELSE 0 END AS zero FROM fac),
above AS (
  SELECT *,
    coalesce(sum(logf) OVER (PARTITION BY Contaminant ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
      AS above_log,
    coalesce(sum(zero) OVER (PARTITION BY Contaminant ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
      AS above_zero
  FROM logs
),
totals AS (
  SELECT Contaminant, sum(d) AS NumDetected, sum(m - d) AS NumCensored,
    min(CASE WHEN d > 0 THEN x END) AS MinDetected
  FROM comp GROUP BY Contaminant
),
jumps AS (
  SELECT a.*, t.MinDetected, CASE WHEN above_zero > 0 THEN 0.0 ELSE exp(above_log) END AS cdf
  FROM above a JOIN totals t ON a.Contaminant = t.Contaminant WHERE a.d > 0
)
SELECT t.Contaminant, CAST(max(t.NumDetected) AS BIGINT) AS NumDetected,
  CAST(max(t.NumCensored) AS BIGINT) AS NumCensored, max(t.MinDetected) AS MinDetected,
  sum(x * cdf * d / risk) + max(t.MinDetected) * sum(CASE WHEN x = j.MinDetected THEN cdf * factor ELSE 0 END)
    AS KMMean
FROM totals t LEFT JOIN jumps j ON j.Contaminant = t.Contaminant
GROUP BY t.Contaminant"""

APPROX_HEAVY_SYSTEMS = """WITH counts AS (
  SELECT PWSID, count(*) AS n FROM samples WHERE PWSID IS NOT NULL GROUP BY PWSID
)
SELECT PWSID, CAST(n AS BIGINT) AS ApproxResults FROM counts
WHERE n >= 0.01 * (SELECT sum(n) FROM counts)"""

# Incremental and streaming jobs end in the same rows as their batch counterparts.
SYSTEM_TABLE_INCREMENTAL = SYSTEM_TABLE

DISTINCT_ORDERED = f"""distinct_rows AS (
  SELECT {ALL_SAMPLE_COLUMNS}, min(_pos) AS _pos
  FROM (SELECT *, row_number() OVER () AS _pos FROM samples) GROUP BY ALL
)"""

STREAM_INGEST_SAMPLES = f"""SELECT DISTINCT {ALL_SAMPLE_COLUMNS}, {COLLECTION_DAY} AS CollectionDay FROM samples"""

STREAM_RUNNING_SUMMARY = f"""WITH {DISTINCT_ORDERED},
results AS (
  SELECT *,
    CASE WHEN {ND} THEN MRL / sqrt(2.0) ELSE AnalyticalResultValue END AS v,
    CASE WHEN {ND} THEN 0 ELSE 1 END AS d
  FROM distinct_rows WHERE PWSID IS NOT NULL AND Contaminant IS NOT NULL
)
SELECT PWSID, Contaminant, avg(v) AS MeanConcentration, max(v) AS MaxConcentration,
  first(MRL ORDER BY ReportedAt, _pos) FILTER (WHERE MRL IS NOT NULL) AS MRL,
  first(Units ORDER BY ReportedAt, _pos) FILTER (WHERE Units IS NOT NULL) AS Units,
  sum(d) / count(*) AS DetectionRate, CAST(count(*) AS BIGINT) AS NumSamples,
  CAST(sum(d) AS BIGINT) AS NumDetections,
  first(State ORDER BY ReportedAt, _pos) FILTER (WHERE State IS NOT NULL) AS State
FROM results GROUP BY PWSID, Contaminant"""

STREAM_WEEKLY_DETECTIONS = f"""WITH d AS (SELECT DISTINCT {ALL_SAMPLE_COLUMNS} FROM samples),
dated AS (SELECT *, {COLLECTION_DAY} AS CollectionDay FROM d WHERE Contaminant IS NOT NULL),
lagged AS (SELECT *, {UTC_DAY} - CollectionDay AS LagDays FROM dated WHERE CollectionDay IS NOT NULL)
SELECT CAST(date_trunc('week', CollectionDay) AS DATE) AS WeekStart, Contaminant,
  CAST(count(*) AS BIGINT) AS NumResults,
  CAST(sum(CASE WHEN {ND} THEN 0 ELSE 1 END) AS BIGINT) AS NumDetections
FROM lagged WHERE LagDays <= 365 GROUP BY 1, 2"""

SYSTEM_ZIP_CLUSTERS = f"""WITH RECURSIVE {BRIDGE},
edges AS (SELECT DISTINCT a.PWSID AS src, b.PWSID AS dst FROM bridge a JOIN bridge b ON a.Zip3 = b.Zip3),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS PWSID, min(dst) AS ClusterID, CAST(count(DISTINCT dst) AS BIGINT) AS ClusterSize
FROM reach GROUP BY src"""

STREAM_AREA_REFRESH = AREA_TABLE.replace("ORDER BY _pos", "ORDER BY ReportedAt, _pos")

STREAM_NEW_DETECTIONS = f"""WITH r AS (
  SELECT *, row_number() OVER () AS _pos FROM samples
), hits AS (
  SELECT *, row_number() OVER (PARTITION BY PWSID, Contaminant ORDER BY ReportedAt, _pos) AS rn
  FROM r WHERE PWSID IS NOT NULL AND Contaminant IS NOT NULL AND NOT ({ND})
)
SELECT PWSID, Contaminant, SampleID, AnalyticalResultValue, Units, ReportedAt FROM hits WHERE rn = 1"""

REGISTRY_LATEST_SQL = f"WITH {REGISTRY_LATEST}\nSELECT * EXCLUDE (rn) FROM registry_latest"

LATEST_RESULTS = f"""SELECT {ALL_SAMPLE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY SampleID, Contaminant ORDER BY ReportedAt DESC, _pos DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS _pos FROM samples) WHERE Contaminant IS NOT NULL
) WHERE rn = 1"""


ROW_LOSS_REPORT = f"""WITH {LOCATED},
{WEIGHTS},
step0 AS (SELECT s.PWSID, b.Zip3 FROM summary s LEFT JOIN bridge b ON s.PWSID = b.PWSID),
step2 AS (SELECT * FROM located WHERE {EXCLUDED}),
step3 AS (SELECT * FROM step2 WHERE {TERRITORY_KEPT}),
joined AS (SELECT s.PWSID, w.PopulationServed FROM step3 s LEFT JOIN weights w ON s.PWSID = w.PWSID),
step4 AS (SELECT * FROM joined WHERE PopulationServed > 0),
moves AS (
  SELECT 1 AS StepNo, 'no_zip' AS Step, PWSID, 1 AS before, 0 AS after FROM step0
  UNION ALL SELECT 1, 'no_zip', PWSID, 0, 1 FROM located
  UNION ALL SELECT 2, 'contaminant', PWSID, 1, 0 FROM located
  UNION ALL SELECT 2, 'contaminant', PWSID, 0, 1 FROM step2
  UNION ALL SELECT 3, 'territory', PWSID, 1, 0 FROM step2
  UNION ALL SELECT 3, 'territory', PWSID, 0, 1 FROM step3
  UNION ALL SELECT 4, 'no_population', PWSID, 1, 0 FROM joined
  UNION ALL SELECT 4, 'no_population', PWSID, 0, 1 FROM step4
),
systems AS (
  SELECT StepNo, Step, PWSID, sum(before) AS before, sum(after) AS after FROM moves GROUP BY ALL
)
SELECT StepNo, Step, CAST(sum(before) AS BIGINT) AS RowsIn, CAST(sum(before - after) AS BIGINT) AS RowsDropped,
  CAST(count(*) FILTER (WHERE before > 0 AND after = 0) AS BIGINT) AS SystemsLost
FROM systems GROUP BY StepNo, Step"""

EXPOSURE_BY_AREA_AND_STATE = f"""WITH {LOCATED},
{POPULATION},
rows AS (
  SELECT State, Zip3, Contaminant, PWSID, NumDetections FROM located
  UNION ALL SELECT State, NULL, Contaminant, PWSID, NumDetections FROM located
),
systems AS (
  SELECT State, Zip3, Contaminant, PWSID, max(CASE WHEN NumDetections > 0 THEN 1 ELSE 0 END) AS d
  FROM rows GROUP BY ALL
)
SELECT State, Zip3, Contaminant, CAST(count(*) AS BIGINT) AS NumSystems, CAST(sum(d) AS BIGINT) AS NumDetectingSystems,
  sum(coalesce(Population, 0)) AS PopulationTested, sum(d * coalesce(Population, 0)) AS PopulationDetecting,
  CASE WHEN sum(coalesce(Population, 0)) > 0
       THEN sum(d * coalesce(Population, 0)) / sum(coalesce(Population, 0)) END AS ExposedShare
FROM systems s LEFT JOIN population p ON s.PWSID = p.PWSID GROUP BY State, Zip3, Contaminant"""

FOLDED = "translate(trim({c}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CURATED_RESULTS = f"""WITH named AS (
  SELECT s.*, row_number() OVER () AS _pos, coalesce(
    (SELECT min(a.Contaminant) FROM analytes a WHERE a.Contaminant = s.Contaminant),
    (SELECT min(a.Contaminant) FROM analytes a
     WHERE {FOLDED.format(c='a.Contaminant')} = {FOLDED.format(c='s.Contaminant')})) AS Analyte
  FROM samples s
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY SampleID, Analyte ORDER BY ReportedAt DESC, _pos DESC) AS rn
  FROM named WHERE PWSID IS NOT NULL AND Analyte IS NOT NULL AND ({UGL}) IS NOT NULL
)
SELECT SampleID, Analyte AS Contaminant, PWSID, FacilityID, SamplePointID, SampleEventCode,
  {COLLECTION_DAY} AS CollectionDay, CASE WHEN {ND} THEN 0 ELSE 1 END AS Detected,
  CASE WHEN {ND} THEN NULL ELSE AnalyticalResultValue / ({UGL}) END AS ValueUgL, MRL / ({UGL}) AS MRLUgL,
  translate(State, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS State, ReportedAt
FROM latest WHERE rn = 1"""

RUNNING_ANNUAL_AVERAGES = f"""WITH current AS ({LATEST_RESULTS}),
limits(name, level) AS (VALUES ('PFOA', 0.004), ('PFOS', 0.004), ('PFHxS', 0.01), ('PFNA', 0.01), ('HFPO-DA', 0.01)),
judged AS (
  SELECT PWSID, FacilityID, SamplePointID, Contaminant, level,
    CAST(date_trunc('quarter', {COLLECTION_DAY}) AS DATE) AS Quarter,
    CASE WHEN {ND} THEN 0.0 ELSE AnalyticalResultValue / ({UGL}) END AS v
  FROM current JOIN limits ON Contaminant = name WHERE PWSID IS NOT NULL
), quarters AS (
  SELECT PWSID, FacilityID, SamplePointID, Contaminant, level, Quarter, avg(v) AS QuarterMean
  FROM judged WHERE v IS NOT NULL AND Quarter IS NOT NULL GROUP BY ALL
)
SELECT q.PWSID, q.FacilityID, q.SamplePointID, q.Contaminant, q.Quarter, any_value(q.QuarterMean) AS QuarterMean,
  avg(p.QuarterMean) AS RunningAverage, CAST(count(*) AS INTEGER) AS NumQuarters,
  CASE WHEN avg(p.QuarterMean) > any_value(q.level) * (1 + 1e-9) THEN 1 ELSE 0 END AS Exceeds
FROM quarters q JOIN quarters p
  ON q.PWSID = p.PWSID AND q.FacilityID IS NOT DISTINCT FROM p.FacilityID
  AND q.SamplePointID IS NOT DISTINCT FROM p.SamplePointID AND q.Contaminant = p.Contaminant
  AND p.Quarter BETWEEN q.Quarter - INTERVAL 9 MONTH AND q.Quarter
GROUP BY q.PWSID, q.FacilityID, q.SamplePointID, q.Contaminant, q.Quarter"""

NATIONAL_EXPOSURE_ESTIMATE = f"""WITH {RESULTS},
{POPULATION},
systems AS (
  SELECT p.PWSID, coalesce('=' || r.GW_SW_CODE, '') || (p.Population > 10000) AS stratum, p.Population AS pop
  FROM population p JOIN registry_latest r ON p.PWSID = r.PWSID WHERE p.Population > 0
),
strata AS (SELECT stratum, count(*) AS n_all, sum(pop) AS pop_all FROM systems GROUP BY stratum),
tested AS (
  SELECT r.Contaminant, s.PWSID, s.stratum, s.pop, max(r.d) AS d
  FROM results r JOIN systems s ON r.PWSID = s.PWSID GROUP BY ALL
),
ratios AS (
  SELECT *, sum(pop * d) OVER w / sum(pop) OVER w AS r FROM tested WINDOW w AS (PARTITION BY Contaminant, stratum)
),
parts AS (
  SELECT Contaminant, stratum, count(*) AS n, sum(pop) AS p, any_value(r) AS r, sum((pop * (d - r)) ** 2) AS e2
  FROM ratios GROUP BY Contaminant, stratum
),
terms AS (
  SELECT Contaminant, n, pop_all, pop_all * r AS estimate,
    CASE WHEN n = n_all THEN 0 WHEN n > 1 THEN (pop_all / p) ** 2 * (1 - n / n_all) * n / (n - 1) * e2 END AS variance
  FROM parts JOIN strata USING (stratum)
)
SELECT Contaminant, CAST(sum(n) AS BIGINT) AS NumTested, sum(estimate) AS EstimatedPopulation,
  sum(pop_all) AS CoveredPopulation, sum(estimate) / sum(pop_all) AS EstimatedShare,
  CASE WHEN count(variance) = count(*) THEN sqrt(sum(variance)) END AS StandardError
FROM terms GROUP BY Contaminant"""

# The area table of the results before the newest quarter, in the place of all results.
OLD_SAMPLES = f"""(SELECT * FROM samples WHERE {UTC_DAY} < (SELECT date_trunc('quarter', max({UTC_DAY})) FROM samples))"""
OLD_AREA = AREA.replace("FROM samples", f"FROM {OLD_SAMPLES}")

RELEASE_COMPARISON = f"""WITH old AS (WITH {OLD_AREA} SELECT * FROM area),
new AS (WITH {AREA} SELECT * FROM area)
SELECT coalesce(n.Zip3, o.Zip3) AS Zip3, coalesce(n.Contaminant, o.Contaminant) AS Contaminant,
  CASE WHEN o.Zip3 IS NULL THEN 'added' WHEN n.Zip3 IS NULL THEN 'removed' ELSE 'changed' END AS Change,
  o.NumSamples AS OldNumSamples, n.NumSamples AS NewNumSamples,
  o.NumDetections AS OldNumDetections, n.NumDetections AS NewNumDetections,
  o.NumSystems AS OldNumSystems, n.NumSystems AS NewNumSystems,
  o.DetectionRate AS OldDetectionRate, n.DetectionRate AS NewDetectionRate,
  o.MeanConcentration AS OldMeanConcentration, n.MeanConcentration AS NewMeanConcentration
FROM old o FULL JOIN new n ON o.Zip3 = n.Zip3 AND o.Contaminant = n.Contaminant
WHERE (o.NumSamples, o.NumDetections, o.NumSystems) IS DISTINCT FROM (n.NumSamples, n.NumDetections, n.NumSystems)"""


ZIP_CODE_REPORT = f"""WITH curated AS ({CURATED_RESULTS}),
bare AS (
  SELECT PWSID, regexp_replace(regexp_replace(ZIPCODE, '^\\s+|\\s+$', '', 'g'), '-[0-9]{{4}}$', '') AS z
  FROM zips WHERE PWSID IS NOT NULL
), served AS (
  SELECT DISTINCT PWSID, CASE WHEN length(z) BETWEEN 1 AND 4 THEN lpad(z, 5, '0') ELSE z END AS ZipCode
  FROM bare WHERE regexp_full_match(z, '[0-9]{{1,5}}')
), systems AS (
  SELECT ZipCode, Contaminant, c.PWSID, max(Detected) AS d, max(ValueUgL) AS v
  FROM curated c JOIN served s ON c.PWSID = s.PWSID GROUP BY ALL
), judged AS (SELECT *, max(v) OVER (PARTITION BY ZipCode, Contaminant) AS top FROM systems)
SELECT ZipCode, Contaminant, count(*) AS NumSystems, CAST(sum(d) AS BIGINT) AS NumDetectingSystems, max(v) AS MaxUgL,
  min(PWSID) FILTER (WHERE v >= top - abs(top) * 1e-9) AS MaxPWSID
FROM judged GROUP BY ZipCode, Contaminant"""

UNIT_SLIP_CANDIDATES = f"""WITH rows AS (SELECT * FROM ({CURATED_RESULTS}) WHERE Detected = 1 AND ValueUgL > 0),
medians AS (SELECT Contaminant, median(ValueUgL) AS m FROM rows GROUP BY Contaminant),
others AS (
  SELECT r.SampleID, r.Contaminant, r.PWSID, r.ValueUgL, m.m,
    (SELECT median(o.ValueUgL) FROM rows o
     WHERE o.PWSID = r.PWSID AND o.Contaminant = r.Contaminant AND o.SampleID <> r.SampleID) AS own
  FROM rows r JOIN medians m USING (Contaminant)
)
SELECT SampleID, Contaminant, PWSID, ValueUgL,
  CASE WHEN ValueUgL > m THEN ValueUgL / 1000 ELSE ValueUgL * 1000 END AS SuggestedUgL, m AS NationalMedianUgL
FROM others
WHERE (ValueUgL > m * sqrt(1000) AND ValueUgL > coalesce(own, m) * sqrt(1000))
   OR (ValueUgL < m / sqrt(1000) AND ValueUgL < coalesce(own, m) / sqrt(1000))"""

QUARTERLY_EXPOSURE_PANEL = f"""WITH curated AS ({CURATED_RESULTS}),
{BRIDGE},
vals AS (
  SELECT PWSID, Contaminant, CAST(date_trunc('quarter', CollectionDay) AS DATE) AS q,
    CASE WHEN Detected = 1 THEN ValueUgL ELSE MRLUgL / sqrt(2.0) END AS v FROM curated
), levels AS (SELECT PWSID, Contaminant, q, avg(v) AS v FROM vals WHERE v IS NOT NULL AND q IS NOT NULL GROUP BY ALL),
quarters AS (SELECT DISTINCT q AS Quarter FROM levels),
held AS (
  SELECT l.PWSID, Contaminant, Quarter, arg_max(l.v, l.q) AS v, max(l.q) AS measured
  FROM quarters JOIN levels l ON l.q <= Quarter GROUP BY ALL
), people AS (
  SELECT PWSID, SUBMISSIONYEARQUARTER AS s, any_value({_number("POPULATION_SERVED_COUNT")}) AS pop
  FROM registry WHERE {_number("POPULATION_SERVED_COUNT")} > 0 GROUP BY ALL
), weighted AS (
  SELECT h.*, coalesce(
    (SELECT arg_max(pop, s) FROM people p WHERE p.PWSID = h.PWSID AND s <= year(Quarter) || 'Q' || quarter(Quarter)),
    (SELECT arg_min(pop, s) FROM people p WHERE p.PWSID = h.PWSID)) AS pop
  FROM held h
)
SELECT Zip3, Contaminant, Quarter, sum(v * pop) / sum(pop) AS MeanConcentration, sum(pop) AS PopulationServed,
  count(*) AS NumSystems, count(*) FILTER (WHERE measured = Quarter) AS NumMeasured
FROM weighted w JOIN bridge b ON w.PWSID = b.PWSID WHERE pop IS NOT NULL GROUP BY Zip3, Contaminant, Quarter"""


def _shrunk(towards: str, group: str) -> str:
    """A rate d / n of ``towards`` drawn to ``m``, over the units of ``group``."""
    return f"""SELECT *, m + CASE WHEN a > 0 THEN a / (a + m * (1 - m) / n) ELSE 0 END * (d / n - m) AS rate FROM (
  SELECT *, greatest(0, sum(n * (d / n - m) ** 2) OVER w / sum(n) OVER w - m * (1 - m) / avg(n) OVER w) AS a
  FROM {towards} WINDOW w AS (PARTITION BY {group}))"""


SMOOTHED_DETECTION_RATES = f"""WITH exposure AS (
  SELECT State, Zip3, Contaminant, NumSystems AS n, NumDetectingSystems AS d FROM ({EXPOSURE_BY_AREA_AND_STATE})
), states AS (
  SELECT *, sum(d) OVER (PARTITION BY Contaminant) / sum(n) OVER (PARTITION BY Contaminant) AS m
  FROM exposure WHERE Zip3 IS NULL
), state_rates AS ({_shrunk("states", "Contaminant")}),
areas AS (
  SELECT e.*, s.rate AS m FROM exposure e JOIN state_rates s
  ON e.State IS NOT DISTINCT FROM s.State AND e.Contaminant = s.Contaminant WHERE e.Zip3 IS NOT NULL
)
SELECT State, Zip3, Contaminant, CAST(n AS BIGINT) AS NumSystems, d / n AS RawRate, m AS StateRate, rate AS SmoothedRate
FROM ({_shrunk("areas", "State, Contaminant")})"""

STREAM_SILENT_POINTS = """WITH r AS (SELECT * FROM samples WHERE PWSID IS NOT NULL),
times AS (SELECT DISTINCT PWSID, FacilityID, SamplePointID, ReportedAt FROM r),
gaps AS (
  SELECT *, lead(ReportedAt) OVER (PARTITION BY PWSID, FacilityID, SamplePointID ORDER BY ReportedAt) AS following
  FROM times
), silent AS (
  SELECT * FROM gaps
  WHERE coalesce(following, (SELECT max(ReportedAt) FROM samples)) - ReportedAt > INTERVAL 5160 HOUR
)
SELECT s.PWSID, s.FacilityID, s.SamplePointID, s.ReportedAt AS LastReportedAt,
  count(DISTINCT r.SampleEventCode) AS NumEvents
FROM silent s JOIN r ON r.PWSID = s.PWSID AND r.FacilityID IS NOT DISTINCT FROM s.FacilityID
  AND r.SamplePointID IS NOT DISTINCT FROM s.SamplePointID AND r.ReportedAt <= s.ReportedAt
GROUP BY ALL
HAVING count(DISTINCT r.SampleEventCode) < 2 OR (count(DISTINCT r.SampleEventCode) < 4
  AND NOT bool_and(coalesce(r.FacilityWaterType = 'GW', false)))"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    names = [
        "sample_summary", "impute_non_detects", "area_bridge", "area_state_lookup", "located_summary",
        "survey_features", "registry_weights", "detections_by_contaminant", "contaminant_coverage",
        "system_table", "rare_contaminant_filter", "full_coverage_systems", "drop_unresolved_states",
        "area_table", "area_table_preview", "documented_area_table", "area_null_counts", "area_cardinality",
        "area_population_summary", "weighted_area_concentration", "duplicate_results", "correction_history",
        "unlocated_systems", "unweighted_systems", "zip_code_validation", "survey_vocabulary_check",
        "registry_duplicates", "mixed_units_check", "mrl_mismatch", "late_results", "sample_quarantine",
        "population_exposed", "state_contaminant_summary", "top_systems_by_concentration",
        "concentration_quantiles", "detection_rate_by_system_type", "detections_by_sample_event",
        "source_type_association", "unit_harmonized_summary", "treatment_comparison",
        "contaminant_cooccurrence", "monthly_detection_trend", "reporting_latency", "first_detection",
        "repeat_detections", "zip3_rank_within_state", "system_profile", "sample_point_summary",
        "total_pfas_per_sample", "threshold_exceedances", "system_table_incremental", "latest_results",
        "stream_ingest_samples", "stream_running_summary", "stream_weekly_detections", "stream_new_detections",
        "stream_area_refresh", "system_zip_clusters", "systems_above_limits",
        "hazard_index", "kaplan_meier_mean", "approx_heavy_systems", "row_loss_report", "exposure_by_area_and_state",
        "curated_results", "running_annual_averages", "national_exposure_estimate", "release_comparison",
        "zip_code_report", "unit_slip_candidates", "quarterly_exposure_panel", "smoothed_detection_rates",
        "stream_silent_points",
    ]
    out = {n: globals()[n.upper()] for n in names}
    out["registry_latest"] = REGISTRY_LATEST_SQL
    return out
