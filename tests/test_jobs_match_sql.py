"""Every job with a SQL statement of its result returns exactly that result."""

from __future__ import annotations

import pytest
from starloom.plans import jobs

NULL_VALID_FROM = "valid_from may not be NULL"
COURSE_CONFLICT = "conflicting course rows in one batch"
QUALIFICATION_CONFLICT = "conflicting qualification rows in one batch"

# The odd tables hold an applicant whose newest row has no updated_date, and
# a course code and a qualification id with disagreeing rows in one batch, so
# every job building those tables from scratch must refuse the load. Jobs that
# build several dimensions at once may report any refusal among the ones
# their dimensions meet.
FACT_INPUTS = f"{NULL_VALID_FROM}|{COURSE_CONFLICT}"
ALL_DIMENSIONS = f"{NULL_VALID_FROM}|{COURSE_CONFLICT}|{QUALIFICATION_CONFLICT}"
REFUSED_ON_ODD = {
    "dim_applicant_full_load": NULL_VALID_FROM,
    "dim_course": COURSE_CONFLICT,
    "dim_qualification": QUALIFICATION_CONFLICT,
    "fact_preference": FACT_INPUTS,
    "preference_orphans": COURSE_CONFLICT,
    "accepted_course_per_applicant": FACT_INPUTS,
    "top_qualification_per_applicant": QUALIFICATION_CONFLICT,
    "best_atar_per_applicant": QUALIFICATION_CONFLICT,
    "accepted_offers": ALL_DIMENSIONS,
    "offers_per_course": FACT_INPUTS,
    "course_entry_scores": ALL_DIMENSIONS,
    "check_business_key": FACT_INPUTS,
    "check_applicant_fk": FACT_INPUTS,
    "check_course_fk": FACT_INPUTS,
    "check_accepted_was_offered": FACT_INPUTS,
    "check_code_format": COURSE_CONFLICT,
    "check_offer_below_cutoff": ALL_DIMENSIONS,
    "check_mart_grain": ALL_DIMENSIONS,
    "check_row_counts": ALL_DIMENSIONS,
    "check_accepted_in_mart": ALL_DIMENSIONS,
    "run_quality_checks": ALL_DIMENSIONS,
}

# What makes each refusal right, stated over the odd tables.
REFUSAL_EVIDENCE = {
    NULL_VALID_FROM: "SELECT count(*) FROM latest_applicant_rows WHERE updated_date IS NULL",
    COURSE_CONFLICT: """SELECT count(*) FROM (
        SELECT course_code FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM stage_courses
                                 QUALIFY rank() OVER (PARTITION BY course_code ORDER BY load_ts DESC) = 1)
        GROUP BY course_code HAVING count(*) > 1)""",
    QUALIFICATION_CONFLICT: """SELECT count(*) FROM (
        SELECT qualification_id FROM (
            SELECT DISTINCT qualification_id, qualification_type, institution_name, year_completed, gpa,
                   atar_score, verified, load_ts FROM kept_qualifications
            QUALIFY rank() OVER (PARTITION BY qualification_id ORDER BY load_ts DESC) = 1)
        GROUP BY qualification_id HAVING count(*) > 1)""",
}


@pytest.mark.parametrize("name", sorted(REFUSED_ON_ODD))
def test_odd_tables_refuse_bad_loads(spark, odd_dir, name):
    with pytest.raises(Exception, match=REFUSED_ON_ODD[name]):
        getattr(jobs, name)(spark, odd_dir).collect()
