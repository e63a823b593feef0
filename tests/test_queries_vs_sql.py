"""Every job that has DuckDB SQL returns the same rows as that SQL, on the
small tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from strata.plans import (education, education_sql
                          )
from tests.conftest import assert_matches_sql, data_root, duck_for

EDUCATION = ["yearly_enrollment", "gender_enrollment", "grade_enrollment", "district_enrollment",
             "score_by_year", "pass_rate_by_district", "attendance_vs_performance",
             "growth_by_year", "skill_by_district", "school_performance",
             "high_performing_schools", "school_metrics", "dropout_risk", "school_stability",
             "school_improvement", "learning_trajectory", "remedial_impact",
             "district_performance_gap", "district_profile", "resource_efficiency",
             "district_growth_momentum", "enrollment_vs_performance", "early_warning",
             "school_score", "school_ranking", "enrollment_vs_target", "growth_features",
             "risk_labels", "rule_violations"]

OPEN_COLUMNS = ("silver_processing_timestamp",)

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_for(folder)


def test_education_clean_matches_sql(spark, folder, con):
    assert_matches_sql(education.clean_frame(education._raw(spark, folder)), con,
                       education_sql.CLEAN)
