"""DuckDB SQL stating what some queries return, used to test them.

Each statement reads the Parquet tables registered as views under their own
names.  ``current_answers`` expands to the common step: records of each
file's newest valid load, with answers looked up by header name in the
load's own header record.
"""

from __future__ import annotations


def current_answers(table: str, answers: dict[str, str]) -> str:
    """SQL (a WITH clause ending in a ``cur`` relation) for current records
    of ``table`` with one column per answer name -> header text."""
    picks = ",\n       ".join(f"r.f[list_position(h.h, '{hdr}')] AS \"{name}\""
                              for name, hdr in answers.items())
    return f"""
WITH rec AS (
  SELECT load_id, file_name, fileset_id, loaded_at, record_no,
         list_value(*COLUMNS('^csv_field[0-9]+$')) AS f
  FROM {table}),
hdr AS (
  SELECT load_id, list_filter(f, lambda x: x IS NOT NULL) AS h,
         len(list_filter(f, lambda x: x IS NOT NULL)) AS width
  FROM rec WHERE record_no = 1),
loads AS (
  SELECT r.load_id, any_value(r.file_name) AS file_name, any_value(r.loaded_at) AS loaded_at,
         count(*) FILTER (WHERE r.record_no > 1
           AND len(list_filter(r.f[1:h.width], lambda x: x IS NULL)) > 0) AS short_records
  FROM rec r JOIN hdr h USING (load_id) GROUP BY r.load_id),
cur_loads AS (
  SELECT load_id FROM (
    SELECT load_id, row_number() OVER (PARTITION BY file_name
                                       ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM loads WHERE short_records = 0) WHERE rn = 1),
cur AS (
  SELECT r.load_id, r.file_name, r.fileset_id, r.loaded_at, r.record_no,
       {picks}
  FROM rec r JOIN hdr h USING (load_id) JOIN cur_loads USING (load_id)
  WHERE r.record_no > 1)"""


SUBMISSIONS_PER_SURVEYOR_SQL = current_answers(
    "survey_parent", {"surveyor": "Input_Surveyor_ID", "device": "deviceid"}) + """
SELECT surveyor, count(*) AS submissions, count(DISTINCT fileset_id) AS file_sets,
       count(DISTINCT CASE WHEN device <> '' THEN device END) AS devices
FROM cur GROUP BY surveyor"""

PLOT_AREA_BY_CROP_SQL = current_answers(
    "survey_plots", {"crop": "plot_crop_main", "a": "plot_area_rai"}) + """
, typed AS (
  SELECT crop, CASE WHEN regexp_full_match(a, '-?[0-9]+(\\.[0-9]+)?')
                    THEN CAST(a AS DOUBLE) END AS area FROM cur)
SELECT crop, count(*) AS plots, count(area) AS with_area, sum(area) AS total_area,
       avg(area) AS average_area
FROM typed GROUP BY crop"""

PLOT_YIELD_BY_TENURE_SQL = current_answers(
    "survey_plots", {"tenure": "plot_PGS_tenure", "y": "plot_PGS_yield_day"}) + """
SELECT tenure, avg(CAST(y AS DOUBLE)) AS average, sum(CAST(y AS DOUBLE)) AS total,
       count(*) AS n
FROM cur
WHERE tenure IS NOT NULL AND tenure <> '' AND regexp_full_match(y, '-?[0-9]+(\\.[0-9]+)?')
GROUP BY tenure"""

SUBMISSION_PAGE_SQL = current_answers(
    "survey_parent", {"submission_date": "SubmissionDate", "submission_key": "KEY"}) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY submission_date NULLS FIRST, submission_key NULLS FIRST,
                                     load_id, record_no) AS rank,
         load_id, record_no, submission_key, submission_date
  FROM cur)
WHERE rank BETWEEN 101 AND 150"""

USER_ENTITLEMENTS_SQL = """
SELECT u.uid, u.user_name, r.role_name, p.permission_item
FROM app_users u
JOIN user_roles r ON u.role_id = r.id
JOIN role_permissions g ON r.id = g.role_id
JOIN permission_items p ON g.permission_item_id = p.id"""

QUESTION_LIST_SQL = """
SELECT id, question_src_id, question_text, ' ' AS description
FROM questions WHERE question_text IS NOT NULL AND question_text <> ''"""

LOAD_MANIFEST_PARENT_SQL = current_answers("survey_parent", {}).replace(
    "cur AS (\n  SELECT r.load_id, r.file_name, r.fileset_id, r.loaded_at, r.record_no,\n       \n",
    "cur AS (\n  SELECT r.load_id, r.file_name, r.fileset_id, r.loaded_at, r.record_no\n") + """
SELECT l.load_id, l.file_name, h.width, l.short_records,
       CASE WHEN l.short_records > 0 THEN 'rejected'
            WHEN c.load_id IS NOT NULL THEN 'current' ELSE 'superseded' END AS status
FROM loads l JOIN hdr h USING (load_id) LEFT JOIN cur_loads c USING (load_id)"""

ORACLES = {
    "submissions_per_surveyor": SUBMISSIONS_PER_SURVEYOR_SQL,
    "plot_area_by_crop": PLOT_AREA_BY_CROP_SQL,
    "plot_yield_by_tenure": PLOT_YIELD_BY_TENURE_SQL,
    "submission_page": SUBMISSION_PAGE_SQL,
}
