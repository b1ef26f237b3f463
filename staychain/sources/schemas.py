"""Declared schemas of the source tables: the columns the jobs read.

Ids and concept ids are 64-bit integers; times are timestamps without zone
read as UTC; dates are dates. Only these columns are read from the sources.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CDM_SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(
        ("person_id", L),
        ("gender_concept_id", L),
        ("year_of_birth", I),
    ),
    "visit_occurrence": _schema(
        ("visit_occurrence_id", L),
        ("person_id", L),
        ("visit_concept_id", L),
        ("visit_start_datetime", TS),
        ("visit_end_datetime", TS),
        ("src_name", S),
    ),
    "measurement": _schema(
        ("measurement_id", L),
        ("person_id", L),
        ("measurement_concept_id", L),
        ("measurement_datetime", TS),
        ("value_as_number", D),
        ("unit_concept_id", L),
        ("unit_source_value", S),
    ),
    "observation": _schema(
        ("observation_id", L),
        ("person_id", L),
        ("observation_datetime", TS),
    ),
    "drug_exposure": _schema(
        ("drug_exposure_id", L),
        ("person_id", L),
        ("drug_concept_id", L),
        ("route_concept_id", L),
        ("drug_exposure_start_date", DT),
        ("drug_exposure_start_datetime", TS),
        ("drug_exposure_end_date", DT),
        ("drug_exposure_end_datetime", TS),
    ),
    "procedure_occurrence": _schema(
        ("procedure_occurrence_id", L),
        ("person_id", L),
        ("procedure_concept_id", L),
        ("procedure_date", DT),
        ("procedure_datetime", TS),
    ),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", L),
        ("person_id", L),
        ("condition_concept_id", L),
        ("condition_start_date", DT),
    ),
    "death": _schema(
        ("person_id", L),
        ("death_date", DT),
    ),
    "concept": _schema(
        ("concept_id", L),
        ("concept_name", S),
        ("domain_id", S),
        ("vocabulary_id", S),
        ("concept_class_id", S),
        ("standard_concept", S),
        ("invalid_reason", S),
    ),
    "concept_ancestor": _schema(
        ("ancestor_concept_id", L),
        ("descendant_concept_id", L),
    ),
}

CDM_TABLES = tuple(CDM_SCHEMAS)

# Source types a declared type accepts; the value is cast to the declared type.
_ACCEPTED = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType),
    T.DateType: (T.DateType,),
    T.BooleanType: (T.BooleanType,),
}


def accepts(declared: T.DataType, found: T.DataType) -> bool:
    """Whether a source column of type ``found`` can be read as ``declared``."""
    return isinstance(found, _ACCEPTED.get(type(declared), (type(declared),)))


# The 21 columns of the chain table, in order, with their types.
CHAIN_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("person_id", L),
        T.StructField("src_name", I),
        T.StructField("global_chain_id", S),
        T.StructField("chain_start", TS),
        T.StructField("chain_end", TS),
        T.StructField("hospital_los_hours", D),
        T.StructField("has_procedure", T.BooleanType()),
        T.StructField("has_drugs", T.BooleanType()),
        T.StructField("num_measurements", L),
        T.StructField("num_measurement_types", L),
        T.StructField("distinct_minute_events", L),
        T.StructField("num_observations", L),
        T.StructField("obs_distinct_minute_events", L),
        T.StructField("meas_per_hour", D),
        T.StructField("meas_min_events_per_hour", D),
        T.StructField("obs_min_events_per_hour", D),
        T.StructField("combined_min_events_per_hour", D),
        T.StructField("icu_by_procedure", T.BooleanType()),
        T.StructField("icu_by_drug", T.BooleanType()),
        T.StructField("icu_by_monitoring", T.BooleanType()),
        T.StructField("icu_level_care", T.BooleanType()),
    ]
)
CHAIN_COLUMNS = tuple(f.name for f in CHAIN_TABLE_SCHEMA.fields)
