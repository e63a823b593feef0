"""DuckDB SQL stating what the education jobs return. ``_CLEAN`` defines ``e``,
the cleaned enrolment rows every mart reads."""

_CLEAN = r"""
WITH std AS (
  SELECT school_id, school_name,
         CASE WHEN district IS NOT NULL THEN array_to_string(list_transform(
              regexp_extract_all(regexp_replace(district, '^\s+|\s+$', '', 'g'),
                                 '(\pL+|[^\pL]+)'),
              lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:])
                        ELSE x END), '') END AS district,
         academic_year, grade,
         CASE lower(gender) WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male'
                            WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' END AS gender,
         * EXCLUDE (school_id, school_name, district, academic_year, grade, gender)
  FROM enrollment_files),
fills AS (
  SELECT grade, avg(avg_exam_score) AS f_score, avg(pass_percentage) AS f_pass,
         avg(attendance_rate) AS f_att, median(enrolled_students) AS f_enr,
         median(learning_growth_index) AS f_growth
  FROM std WHERE grade IS NOT NULL GROUP BY grade),
filled AS (
  SELECT s.*, coalesce(s.avg_exam_score, f.f_score) AS c_score,
         coalesce(s.pass_percentage, f.f_pass) AS c_pass,
         coalesce(s.attendance_rate, f.f_att) AS c_att,
         coalesce(s.enrolled_students, f.f_enr) AS c_enr,
         coalesce(s.learning_growth_index, f.f_growth) AS c_growth
  FROM std s LEFT JOIN fills f ON s.grade = f.grade),
e AS (
  SELECT school_id, school_name, district, academic_year, grade, gender,
         c_enr AS enrolled_students,
         CASE WHEN c_score < 0 THEN 0.0 WHEN c_score > 100 THEN 100.0 ELSE c_score END
           AS avg_exam_score,
         median_exam_score,
         CASE WHEN c_pass < 0 THEN 0.0 WHEN c_pass > 100 THEN 100.0 ELSE c_pass END
           AS pass_percentage,
         fail_percentage, distinction_percentage,
         CASE WHEN c_att < 0 THEN 0.0 WHEN c_att > 100 THEN 100.0 ELSE c_att END
           AS attendance_rate,
         avg_internal_score, exam_participation_rate, remedial_percentage,
         student_teacher_ratio, digital_access_percentage, scholarship_percentage,
         CASE WHEN c_growth < 0 THEN 0.0 WHEN c_growth > 1 THEN 1.0 ELSE c_growth END
           AS learning_growth_index,
         subject_pass_rate, skill_index, source_file
  FROM filled)
"""

CLEAN = _CLEAN + "SELECT * FROM e"

YEARLY_ENROLLMENT = _CLEAN + """
SELECT academic_year, sum(enrolled_students) AS total_enrollment FROM e GROUP BY academic_year
"""
GENDER_ENROLLMENT = _CLEAN + """
SELECT gender, sum(enrolled_students) AS total_enrollment FROM e GROUP BY gender
"""
GRADE_ENROLLMENT = _CLEAN + """
SELECT grade, sum(enrolled_students) AS total_enrollment FROM e GROUP BY grade
"""
DISTRICT_ENROLLMENT = _CLEAN + """
SELECT district, sum(enrolled_students) AS total_enrollment FROM e GROUP BY district
"""
SCORE_BY_YEAR = _CLEAN + """
SELECT academic_year, avg(avg_exam_score) AS avg_exam_score FROM e GROUP BY academic_year
"""
PASS_RATE_BY_DISTRICT = _CLEAN + """
SELECT district, avg(pass_percentage) AS avg_pass_rate FROM e GROUP BY district
"""
ATTENDANCE_VS_PERFORMANCE = _CLEAN + """
SELECT district, avg(attendance_rate) AS avg_attendance, avg(avg_exam_score) AS avg_exam_score
FROM e GROUP BY district
"""
GROWTH_BY_YEAR = _CLEAN + """
SELECT academic_year, avg(learning_growth_index) AS avg_learning_growth
FROM e GROUP BY academic_year
"""
SKILL_BY_DISTRICT = _CLEAN + """
SELECT district, avg(skill_index) AS avg_skill_index FROM e GROUP BY district
"""

_PERFORMANCE = """
SELECT school_id, school_name, district, academic_year,
       avg(avg_exam_score) AS avg_exam_score, avg(pass_percentage) AS avg_pass_rate,
       avg(attendance_rate) AS avg_attendance, avg(learning_growth_index) AS avg_learning_growth,
       avg(skill_index) AS avg_skill_index
FROM e GROUP BY school_id, school_name, district, academic_year
"""
SCHOOL_PERFORMANCE = _CLEAN + _PERFORMANCE
HIGH_PERFORMING_SCHOOLS = _CLEAN + "SELECT * FROM (" + _PERFORMANCE + \
    ") WHERE avg_pass_rate >= 80 AND avg_attendance >= 85"

_METRICS = """
, metrics AS (
SELECT school_id, school_name, district, academic_year,
       avg(attendance_rate) AS avg_attendance, avg(pass_percentage) AS avg_pass_rate,
       avg(learning_growth_index) AS avg_learning_growth, avg(skill_index) AS avg_skill_index,
       avg(digital_access_percentage) AS avg_digital_access,
       avg(remedial_percentage) AS avg_remedial
FROM e GROUP BY school_id, school_name, district, academic_year),
scores AS (
SELECT *, 0.35 * avg_pass_rate + 0.25 * avg_attendance + 0.2 * 100.0 * avg_learning_growth
          + 0.2 * avg_skill_index AS school_score
FROM metrics)
"""
SCHOOL_METRICS = _CLEAN + _METRICS + "SELECT * FROM metrics"
SCHOOL_SCORE = _CLEAN + _METRICS + "SELECT * FROM scores"
SCHOOL_RANKING = _CLEAN + _METRICS + """
SELECT *, CAST(rank() OVER (ORDER BY school_score DESC NULLS LAST) AS INTEGER) AS overall_rank,
       CAST(rank() OVER (PARTITION BY district ORDER BY school_score DESC NULLS LAST) AS INTEGER)
         AS district_rank
FROM scores
"""
DROPOUT_RISK = _CLEAN + _METRICS + """
, risk AS (
SELECT *, 0.25 * (1 - avg_attendance / 100) + 0.25 * (1 - avg_pass_rate / 100)
          + 0.15 * (1 - avg_learning_growth) + 0.15 * (1 - avg_skill_index / 100)
          + 0.10 * (1 - avg_digital_access / 100) + 0.10 * (avg_remedial / 100)
          AS dropout_risk_score
FROM metrics)
SELECT *, CASE WHEN dropout_risk_score >= 0.35 THEN 'High'
               WHEN dropout_risk_score >= 0.20 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM risk
"""

SCHOOL_STABILITY = _CLEAN + """
SELECT school_id, school_name, district, avg(avg_exam_score) AS exam_mean_score,
       stddev_samp(avg_exam_score) AS exam_standard_deviation_score,
       avg(pass_percentage) AS mean_pass_rate,
       stddev_samp(pass_percentage) AS pass_rate_standard_deviation
FROM e GROUP BY school_id, school_name, district
"""

_IMPROVEMENT = """
, yearly AS (
SELECT school_id, school_name, district, academic_year, avg(pass_percentage) AS p,
       avg(learning_growth_index) AS g, avg(skill_index) AS s
FROM e WHERE school_id IS NOT NULL GROUP BY school_id, school_name, district, academic_year),
improvement AS (
SELECT school_id, school_name, district,
       arg_max(p, academic_year) FILTER (WHERE p IS NOT NULL)
         - arg_min(p, academic_year) FILTER (WHERE p IS NOT NULL) AS pass_rate_change,
       arg_max(g, academic_year) FILTER (WHERE g IS NOT NULL)
         - arg_min(g, academic_year) FILTER (WHERE g IS NOT NULL) AS learning_growth_change,
       arg_max(s, academic_year) FILTER (WHERE s IS NOT NULL)
         - arg_min(s, academic_year) FILTER (WHERE s IS NOT NULL) AS skill_index_change
FROM yearly GROUP BY school_id, school_name, district)
"""
SCHOOL_IMPROVEMENT = _CLEAN + _IMPROVEMENT + "SELECT * FROM improvement"
LEARNING_TRAJECTORY = _CLEAN + _IMPROVEMENT + """
SELECT *, CASE WHEN learning_growth_change > 0.10 THEN 'Fast Improver'
               WHEN learning_growth_change > 0.02 THEN 'Slow Improver'
               WHEN learning_growth_change < -0.02 THEN 'Declining'
               ELSE 'Stagnant' END AS trajectory_type
FROM improvement
"""

REMEDIAL_IMPACT = _CLEAN + """
SELECT school_id, school_name, district, avg(remedial_percentage) AS avg_remedial,
       avg(pass_percentage) AS avg_pass_rate, avg(learning_growth_index) AS avg_learning_growth
FROM e GROUP BY school_id, school_name, district
"""
DISTRICT_PERFORMANCE_GAP = _CLEAN + """
SELECT district, max(pass_percentage) AS best_school_pass_rate,
       min(pass_percentage) AS worst_school_pass_rate,
       max(pass_percentage) - min(pass_percentage) AS performance_gap
FROM e GROUP BY district
"""
DISTRICT_PROFILE = _CLEAN + """
SELECT district, avg(enrolled_students) AS avg_enrollment, avg(pass_percentage) AS avg_pass_rate,
       avg(digital_access_percentage) AS avg_digital_access, avg(skill_index) AS avg_skill_index
FROM e GROUP BY district
"""
RESOURCE_EFFICIENCY = _CLEAN + """
SELECT district, avg(student_teacher_ratio) AS avg_student_teacher_ratio,
       avg(pass_percentage) AS avg_pass_rate, avg(learning_growth_index) AS avg_learning_growth
FROM e GROUP BY district
"""
DISTRICT_GROWTH_MOMENTUM = _CLEAN + """
SELECT district, academic_year, avg(learning_growth_index) AS avg_learning_growth
FROM e GROUP BY district, academic_year
"""
ENROLLMENT_VS_PERFORMANCE = _CLEAN + """
SELECT school_id, school_name, district, academic_year, avg(enrolled_students) AS avg_enrollment,
       avg(pass_percentage) AS avg_pass_rate
FROM e GROUP BY school_id, school_name, district, academic_year
"""
EARLY_WARNING = _CLEAN + """
SELECT school_id, school_name, district, avg(attendance_rate) AS avg_attendance,
       avg(exam_participation_rate) AS avg_exam_participation,
       avg(remedial_percentage) AS avg_remedial
FROM e GROUP BY school_id, school_name, district
"""
ENROLLMENT_VS_TARGET = _CLEAN + """
SELECT academic_year, sum(enrolled_students) AS actual_enrollment,
       500000000.0 AS target_enrollment, 500000000.0 - sum(enrolled_students) AS gap,
       sum(enrolled_students) / 500000000.0 AS attainment_ratio
FROM e GROUP BY academic_year
"""

GROWTH_FEATURES = _CLEAN + """
, yearly AS (
SELECT school_id, academic_year, coalesce(sum(enrolled_students), 0.0) AS total_enrollment,
       avg(attendance_rate) AS averageattendance, avg(pass_percentage) AS averagepassrate,
       avg(avg_exam_score) AS averageexamscore, avg(learning_growth_index) AS averagelearninggrowth,
       avg(skill_index) AS averageskillindex, avg(digital_access_percentage) AS averagedigitalaccess,
       avg(scholarship_percentage) AS averagescholarship,
       avg(student_teacher_ratio) AS averagestudentteacherratio
FROM e WHERE school_id IS NOT NULL AND academic_year IS NOT NULL
GROUP BY school_id, academic_year),
grown AS (
SELECT *, lag(total_enrollment) OVER (PARTITION BY school_id ORDER BY academic_year)
            AS prev_enrollment
FROM yearly),
rated AS (
SELECT *, CASE WHEN prev_enrollment <> 0
               THEN (total_enrollment - prev_enrollment) / prev_enrollment END AS enrollmentgrowth
FROM grown)
SELECT * FROM rated
WHERE COLUMNS(*) IS NOT NULL
"""

RISK_LABELS = _CLEAN + """
, means AS (
SELECT school_id, avg(attendance_rate) AS averageattendance,
       avg(pass_percentage) AS averagepass_rate, avg(avg_exam_score) AS averageexam_score,
       avg(learning_growth_index) AS averagelearning_growth, avg(skill_index) AS averageskill_index,
       avg(digital_access_percentage) AS averagedigital_access,
       avg(remedial_percentage) AS averageremedial,
       avg(exam_participation_rate) AS averageexam_participation,
       avg(student_teacher_ratio) AS averagestudent_teacher_ratio
FROM e WHERE school_id IS NOT NULL GROUP BY school_id),
cut AS (
SELECT quantile_cont(averageattendance, 0.25) AS a, quantile_cont(averagepass_rate, 0.25) AS p,
       quantile_cont(averagelearning_growth, 0.25) AS g,
       quantile_cont(averageskill_index, 0.25) AS s,
       quantile_cont(averagedigital_access, 0.25) AS d,
       quantile_cont(averageremedial, 0.25) AS r,
       quantile_cont(averageexam_participation, 0.25) AS x,
       quantile_cont(averagestudent_teacher_ratio, 0.25) AS t
FROM means)
SELECT m.*, CAST(coalesce(m.averageattendance <= c.a, false)
                 OR coalesce(m.averagepass_rate <= c.p, false)
                 OR coalesce(m.averagelearning_growth <= c.g, false)
                 OR coalesce(m.averageskill_index <= c.s, false)
                 OR coalesce(m.averagedigital_access <= c.d, false)
                 OR coalesce(m.averageremedial <= c.r, false)
                 OR coalesce(m.averageexam_participation <= c.x, false)
                 OR coalesce(m.averagestudent_teacher_ratio <= c.t, false) AS INTEGER)
         AS dropout_risk
FROM means m, cut c
"""

_CLEAN_COLUMNS = [
    "school_id", "school_name", "district", "academic_year", "grade", "gender",
    "enrolled_students", "avg_exam_score", "median_exam_score", "pass_percentage",
    "fail_percentage", "distinction_percentage", "attendance_rate", "avg_internal_score",
    "exam_participation_rate", "remedial_percentage", "student_teacher_ratio",
    "digital_access_percentage", "scholarship_percentage", "learning_growth_index",
    "subject_pass_rate", "skill_index", "source_file",
]

RULE_VIOLATIONS = _CLEAN + """
SELECT CAST(""" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _CLEAN_COLUMNS) + """
            AS BIGINT) AS missing_cells,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('Male', 'Female'))
         AS invalid_gender,
       count(*) FILTER (WHERE academic_year IS NULL OR academic_year NOT BETWEEN 2020 AND 2024)
         AS invalid_years,
       count(*) FILTER (WHERE avg_exam_score < 0 OR avg_exam_score > 100) AS invalid_scores,
       count(*) FILTER (WHERE pass_percentage < 0 OR pass_percentage > 100) AS invalid_pass,
       count(*) FILTER (WHERE attendance_rate < 0 OR attendance_rate > 100) AS invalid_attendance,
       count(*) FILTER (WHERE learning_growth_index < 0 OR learning_growth_index > 1)
         AS invalid_growth
FROM e
"""

COHORT_PROGRESSION = _CLEAN + """
, cohorts AS (SELECT school_id, academic_year, grade, coalesce(sum(enrolled_students), 0) AS size FROM e
              WHERE school_id IS NOT NULL AND grade IS NOT NULL GROUP BY ALL)
SELECT a.school_id, a.academic_year, count(*) AS cohorts, sum(a.size) AS students, sum(b.size) AS next_year_students,
       sum(b.size) / nullif(sum(a.size), 0) AS progression_rate
FROM cohorts a JOIN cohorts b ON a.school_id = b.school_id AND b.academic_year = a.academic_year + 1 AND b.grade = a.grade + 1
GROUP BY a.school_id, a.academic_year
"""
