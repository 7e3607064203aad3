"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare jobs with.

The SQL runs over views named after the tables. It states what a job returns
in plain relational terms, independently of the Spark code.
"""

from oenolytics.columns import MEASUREMENTS, PROFILED, SAMPLE_COLUMNS

# Both cohort tables stacked with a cohort column.
STACKED = (
    "(SELECT 'red' AS cohort, * FROM wine_red "
    "UNION ALL SELECT 'white' AS cohort, * FROM wine_white)"
)

# The repeatable 70/30 split: true for training rows.
TRAIN_PREDICATE = (
    "CAST('0x' || substr(md5('2018:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000"
)

# Rows fit for learning: score and every measurement present.
COMPLETE_PREDICATE = " AND ".join(f"{c} IS NOT NULL" for c in PROFILED)

MEASUREMENT_LIST = ", ".join(MEASUREMENTS)
PROFILED_LIST = ", ".join(PROFILED)
SAMPLE_LIST = ", ".join(SAMPLE_COLUMNS)
