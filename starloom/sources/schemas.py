"""Fixed schemas of the landing, warehouse and mart tables.

Landing tables hold every source column as text plus the audit columns;
schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Source columns of each extract, in file order.
APPLICANT_COLUMNS = (
    "applicant_id", "first_name", "last_name", "date_of_birth", "email",
    "phone", "state", "postcode", "created_date", "updated_date",
)
COURSE_COLUMNS = (
    "course_code", "course_name", "institution_code", "institution_name", "campus",
    "study_mode", "duration_years", "atar_cutoff", "csp_available", "active_flag",
)
QUALIFICATION_COLUMNS = (
    "qualification_id", "applicant_id", "qualification_type", "institution_name",
    "year_completed", "gpa", "atar_score", "verified",
)
PREFERENCE_COLUMNS = (
    "preference_id", "applicant_id", "course_code", "preference_order", "application_year",
    "offer_status", "offer_date", "response", "response_date",
)

EXTRACT_COLUMNS = {
    "raw_applicants": APPLICANT_COLUMNS,
    "raw_courses": COURSE_COLUMNS,
    "raw_qualifications": QUALIFICATION_COLUMNS,
    "raw_preferences": PREFERENCE_COLUMNS,
}


def text_schema(columns) -> StructType:
    """All-text schema binding CSV fields by position."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def landing_schema(columns) -> StructType:
    """All-text source columns plus ``load_ts`` and ``source_file``."""
    return StructType(
        [
            *text_schema(columns).fields,
            StructField("load_ts", TimestampNTZType(), True),
            StructField("source_file", StringType(), True),
        ]
    )


RAW_SCHEMAS = {name: landing_schema(cols) for name, cols in EXTRACT_COLUMNS.items()}

DIM_APPLICANT = StructType(
    [
        StructField("applicant_sk", LongType(), True),
        StructField("applicant_id", LongType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("date_of_birth", DateType(), True),
        StructField("email", StringType(), True),
        StructField("phone", StringType(), True),
        StructField("state", StringType(), True),
        StructField("postcode", StringType(), True),
        StructField("created_date", DateType(), True),
        StructField("valid_from", DateType(), True),
        StructField("valid_to", DateType(), True),
        StructField("is_current", BooleanType(), True),
        StructField("load_ts", TimestampNTZType(), True),
    ]
)

DIM_COURSE = StructType(
    [
        StructField("course_sk", LongType(), True),
        StructField("course_code", StringType(), True),
        StructField("course_name", StringType(), True),
        StructField("institution_code", StringType(), True),
        StructField("institution_name", StringType(), True),
        StructField("campus", StringType(), True),
        StructField("study_mode", StringType(), True),
        StructField("duration_years", IntegerType(), True),
        StructField("atar_cutoff", DecimalType(5, 2), True),
        StructField("csp_available", BooleanType(), True),
        StructField("is_active", BooleanType(), True),
        StructField("load_ts", TimestampNTZType(), True),
    ]
)

DIM_QUALIFICATION = StructType(
    [
        StructField("qualification_sk", LongType(), True),
        StructField("qualification_id", StringType(), True),
        StructField("applicant_id", LongType(), True),
        StructField("qualification_type", StringType(), True),
        StructField("institution_name", StringType(), True),
        StructField("year_completed", IntegerType(), True),
        StructField("gpa", DecimalType(4, 2), True),
        StructField("atar_score", DecimalType(5, 2), True),
        StructField("verified", BooleanType(), True),
        StructField("load_ts", TimestampNTZType(), True),
    ]
)

FACT_PREFERENCE = StructType(
    [
        StructField("preference_id", StringType(), True),
        StructField("applicant_id", LongType(), True),
        StructField("applicant_sk", LongType(), True),
        StructField("course_code", StringType(), True),
        StructField("course_sk", LongType(), True),
        StructField("preference_order", IntegerType(), True),
        StructField("application_year", IntegerType(), True),
        StructField("offer_status", StringType(), True),
        StructField("offer_date", DateType(), True),
        StructField("response", StringType(), True),
        StructField("response_date", DateType(), True),
        StructField("load_ts", TimestampNTZType(), True),
    ]
)

REJECT_QUALIFICATIONS = StructType(
    [
        *text_schema(QUALIFICATION_COLUMNS).fields,
        StructField("reject_reason", StringType(), True),
        StructField("reject_ts", TimestampNTZType(), True),
        StructField("source_file", StringType(), True),
    ]
)

ACCEPTED_OFFERS = StructType(
    [
        StructField("applicant_id", LongType(), True),
        StructField("full_name", StringType(), True),
        StructField("state", StringType(), True),
        StructField("course_code", StringType(), True),
        StructField("course_name", StringType(), True),
        StructField("institution_name", StringType(), True),
        StructField("qualification_type", StringType(), True),
        StructField("atar_score", DecimalType(5, 2), True),
        StructField("load_ts", TimestampNTZType(), True),
    ]
)

WAREHOUSE_SCHEMAS = {
    "dim_applicant": DIM_APPLICANT,
    "dim_course": DIM_COURSE,
    "dim_qualification": DIM_QUALIFICATION,
    "fact_preference": FACT_PREFERENCE,
    "reject_qualifications": REJECT_QUALIFICATIONS,
    "accepted_offers": ACCEPTED_OFFERS,
}

ALL_SCHEMAS = {**RAW_SCHEMAS, "applicant_history": DIM_APPLICANT, **WAREHOUSE_SCHEMAS}
